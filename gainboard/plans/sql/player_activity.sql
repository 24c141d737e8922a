-- Last snapshot, last rise, days with a rise and the longest run of them, per registered player.
WITH long AS (
  SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, created_date FROM skilling
  UNION ALL
  SELECT id, player_id, 'boss', boss_name, kills, created_date FROM bossing
  UNION ALL
  SELECT id, player_id, 'clue', clue_type, clue_completions, created_date FROM clues
), stepped AS (
  SELECT *, reading > lag(reading) OVER (PARTITION BY player_id, family, metric ORDER BY created_date, id) AS rise
  FROM long WHERE created_date IS NOT NULL
), stored AS (
  SELECT player_id, max(created_date) AS last_stored_at, max(created_date) FILTER (WHERE rise) AS last_gain_at
  FROM stepped GROUP BY player_id
), days AS (
  SELECT DISTINCT player_id, CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS day FROM stepped WHERE rise
), runs AS (
  SELECT player_id, count(*) AS n
  FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY player_id ORDER BY day) AS INTEGER) AS run FROM days)
  GROUP BY player_id, run
), streaks AS (
  SELECT player_id, CAST(sum(n) AS BIGINT) AS active_days, max(n) AS longest_streak FROM runs GROUP BY player_id
)
SELECT p.id AS player_id, rsn, team, last_stored_at, last_gain_at,
       coalesce(active_days, 0) AS active_days, coalesce(longest_streak, 0) AS longest_streak
FROM players p LEFT JOIN stored s ON p.id = s.player_id LEFT JOIN streaks k ON p.id = k.player_id
