-- Readings lower than the previous reading of their series.
WITH long AS (
  SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, ehp AS hours,
         rank, snapshot_date, created_date FROM skilling
  UNION ALL
  SELECT id, player_id, 'boss', boss_name, kills, ehb, rank, snapshot_date, created_date FROM bossing
  UNION ALL
  SELECT id, player_id, 'clue', clue_type, clue_completions, CAST(NULL AS DOUBLE), rank, snapshot_date,
         created_date FROM clues
), stepped AS (
  SELECT *, coalesce(reading - lag(reading) OVER w, 0) AS delta, lag(reading) OVER w AS previous_reading
  FROM long
  WINDOW w AS (PARTITION BY player_id, family, metric ORDER BY created_date ASC NULLS LAST, id ASC)
)
SELECT family, id, player_id, metric, previous_reading, reading
FROM stepped WHERE reading IS NOT NULL AND previous_reading IS NOT NULL AND reading < previous_reading
