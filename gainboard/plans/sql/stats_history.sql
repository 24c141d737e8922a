-- Every totals row with its change and running gain per player.
WITH stepped AS (
  SELECT *,
         coalesce(ehb - lag(ehb) OVER w, 0) AS delta_ehb,
         coalesce(ehp - lag(ehp) OVER w, 0) AS delta_ehp
  FROM stats
  WINDOW w AS (PARTITION BY player_id ORDER BY created_date ASC NULLS LAST, id ASC)
)
SELECT id, player_id,
       CAST(delta_ehb AS DOUBLE) AS delta_ehb, CAST(sum(delta_ehb) OVER w AS DOUBLE) AS cumulative_ehb,
       CAST(delta_ehp AS DOUBLE) AS delta_ehp, CAST(sum(delta_ehp) OVER w AS DOUBLE) AS cumulative_ehp
FROM stepped
WINDOW w AS (PARTITION BY player_id ORDER BY created_date ASC NULLS LAST, id ASC ROWS UNBOUNDED PRECEDING)
