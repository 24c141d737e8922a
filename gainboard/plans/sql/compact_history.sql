-- Rows per table and metric before and after repeated readings are removed.
WITH names AS (
  SELECT id AS player_id, min(rsn) AS rsn FROM players GROUP BY id
), long AS (
  SELECT 'stats' AS table_name, CAST(NULL AS VARCHAR) AS metric, id, player_id, created_date,
         [ehb, ehp, ehc] AS readings FROM stats
  UNION ALL
  SELECT 'skilling', skill_name, id, player_id, created_date, [CAST(exp AS DOUBLE), ehp] FROM skilling
  UNION ALL
  SELECT 'bossing', boss_name, id, player_id, created_date, [CAST(kills AS DOUBLE), ehb] FROM bossing
  UNION ALL
  SELECT 'clues', clue_type, id, player_id, created_date, [CAST(clue_completions AS DOUBLE)] FROM clues
), stepped AS (
  SELECT table_name, metric,
         (lag(player_id) OVER w = player_id AND lag(readings) OVER w IS NOT DISTINCT FROM readings
          AND lead(1) OVER w IS NOT NULL) AS repeated
  FROM long JOIN names USING (player_id)
  WHERE table_name = 'stats' OR metric IS NOT NULL
  WINDOW w AS (PARTITION BY table_name, rsn, metric ORDER BY created_date ASC NULLS LAST, id ASC)
), removed AS (
  SELECT table_name, metric, count(*) AS n FROM stepped WHERE repeated GROUP BY 1, 2
), stored AS (
  SELECT table_name, metric, count(*) AS n FROM long GROUP BY 1, 2
)
SELECT s.table_name, s.metric, s.n AS n_before, s.n - coalesce(r.n, 0) AS n_after
FROM stored s LEFT JOIN removed r ON s.table_name = r.table_name AND s.metric IS NOT DISTINCT FROM r.metric
