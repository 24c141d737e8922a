-- Gain per player and metric from rows stored in the default window.
WITH long AS (
  SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, ehp AS hours,
         rank, snapshot_date, created_date FROM skilling
  UNION ALL
  SELECT id, player_id, 'boss', boss_name, kills, ehb, rank, snapshot_date, created_date FROM bossing
  UNION ALL
  SELECT id, player_id, 'clue', clue_type, clue_completions, CAST(NULL AS DOUBLE), rank, snapshot_date,
         created_date FROM clues
), joined AS (
  SELECT l.*, p.rsn, p.team FROM long l JOIN players p ON l.player_id = p.id
), stepped AS (
  SELECT *, coalesce(reading - lag(reading) OVER w, 0) AS delta, lag(reading) OVER w AS previous_reading
  FROM joined
  WINDOW w AS (PARTITION BY player_id, family, metric ORDER BY created_date ASC NULLS LAST, id ASC)
)
SELECT rsn, team, family, metric, CAST(sum(delta) AS BIGINT) AS gain
FROM stepped
WHERE created_date >= TIMESTAMPTZ '2026-03-16 00:00:00+00' AND created_date < TIMESTAMPTZ '2026-04-20 00:00:00+00'
GROUP BY 1, 2, 3, 4
