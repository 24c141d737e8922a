-- First and last store time of every metric.
WITH long AS (
  SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, ehp AS hours,
         rank, snapshot_date, created_date FROM skilling
  UNION ALL
  SELECT id, player_id, 'boss', boss_name, kills, ehb, rank, snapshot_date, created_date FROM bossing
  UNION ALL
  SELECT id, player_id, 'clue', clue_type, clue_completions, CAST(NULL AS DOUBLE), rank, snapshot_date,
         created_date FROM clues
)
SELECT family, metric, min(created_date) AS first_created, max(created_date) AS last_created,
       count(DISTINCT player_id) AS n_players, count(*) AS n_rows
FROM long GROUP BY family, metric
