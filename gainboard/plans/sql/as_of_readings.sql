-- Reading of every series as it stood at the default moment.
WITH long AS (
  SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, ehp AS hours,
         rank, snapshot_date, created_date FROM skilling
  UNION ALL
  SELECT id, player_id, 'boss', boss_name, kills, ehb, rank, snapshot_date, created_date FROM bossing
  UNION ALL
  SELECT id, player_id, 'clue', clue_type, clue_completions, CAST(NULL AS DOUBLE), rank, snapshot_date,
         created_date FROM clues
)
SELECT player_id, family, metric, id, reading, created_date FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id, family, metric ORDER BY created_date DESC, id DESC) AS back
  FROM long WHERE created_date <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
) WHERE back = 1
