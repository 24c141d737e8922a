-- Rows preceded in id order by a row stored later.
WITH long AS (
  SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, ehp AS hours,
         rank, snapshot_date, created_date FROM skilling
  UNION ALL
  SELECT id, player_id, 'boss', boss_name, kills, ehb, rank, snapshot_date, created_date FROM bossing
  UNION ALL
  SELECT id, player_id, 'clue', clue_type, clue_completions, CAST(NULL AS DOUBLE), rank, snapshot_date,
         created_date FROM clues
)
SELECT r.family, r.id, r.player_id, r.metric, r.created_date FROM long r
WHERE EXISTS (
  SELECT 1 FROM long s
  WHERE s.player_id = r.player_id AND s.family = r.family AND s.metric IS NOT DISTINCT FROM r.metric
    AND s.id < r.id AND s.created_date > r.created_date
)
