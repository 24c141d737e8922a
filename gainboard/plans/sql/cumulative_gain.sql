-- Running gain of every boss series at each row.
WITH stepped AS (
  SELECT *,
         coalesce(kills - lag(kills) OVER w, 0) AS delta_kills,
         coalesce(ehb - lag(ehb) OVER w, 0) AS delta_ehb
  FROM bossing
  WINDOW w AS (PARTITION BY player_id, boss_name ORDER BY created_date ASC NULLS LAST, id ASC)
), gained AS (
  SELECT *,
         sum(delta_kills) OVER w AS cumulative_kills,
         sum(delta_ehb) OVER w AS cumulative_ehb
  FROM stepped
  WINDOW w AS (PARTITION BY player_id, boss_name ORDER BY created_date ASC NULLS LAST, id ASC ROWS UNBOUNDED PRECEDING)
)
SELECT id, player_id, boss_name, CAST(cumulative_kills AS BIGINT) AS cumulative_kills,
       CAST(cumulative_ehb AS DOUBLE) AS cumulative_ehb FROM gained
