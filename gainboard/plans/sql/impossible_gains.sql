-- Gains worth more hours than passed upstream since the previous snapshot.
WITH long AS (
  SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, snapshot_date, created_date FROM skilling
  UNION ALL
  SELECT id, player_id, 'boss', boss_name, kills, snapshot_date, created_date FROM bossing
  UNION ALL
  SELECT id, player_id, 'clue', clue_type, clue_completions, snapshot_date, created_date FROM clues
), stepped AS (
  SELECT *, reading - lag(reading) OVER w AS gain,
         (epoch_us(snapshot_date) - epoch_us(lag(snapshot_date) OVER w)) / 3600000000.0 AS elapsed_hours
  FROM long
  WINDOW w AS (PARTITION BY player_id, family, metric ORDER BY created_date ASC NULLS LAST, id ASC)
)
SELECT family, id, player_id, metric, gain, gain / rate AS gain_hours, CAST(elapsed_hours AS DOUBLE) AS elapsed_hours
FROM stepped JOIN (SELECT DISTINCT family, metric, rate FROM rates WHERE rate > 0) USING (family, metric)
WHERE gain > 0 AND gain / rate > elapsed_hours
