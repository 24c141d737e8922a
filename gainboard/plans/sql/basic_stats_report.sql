-- Latest account totals per player with last change and gain.
WITH joined AS (
  SELECT f.id, f.ehb, f.ehp, f.ehc, f.created_date, p.rsn, p.team
  FROM stats f JOIN players p ON f.player_id = p.id
  
), stepped AS (
  SELECT *,
         coalesce(ehb - lag(ehb) OVER w, 0) AS delta_ehb,
         coalesce(ehp - lag(ehp) OVER w, 0) AS delta_ehp,
         coalesce(ehc - lag(ehc) OVER w, 0) AS delta_ehc,
         row_number() OVER (PARTITION BY rsn ORDER BY created_date DESC NULLS FIRST, id DESC) AS back
  FROM joined
  WINDOW w AS (PARTITION BY rsn ORDER BY created_date ASC NULLS LAST, id ASC)
), gained AS (
  SELECT *,
         sum(delta_ehb) OVER w AS cumulative_ehb,
         sum(delta_ehp) OVER w AS cumulative_ehp,
         sum(delta_ehc) OVER w AS cumulative_ehc
  FROM stepped
  WINDOW w AS (PARTITION BY rsn ORDER BY created_date ASC NULLS LAST, id ASC ROWS UNBOUNDED PRECEDING)
), latest AS (
  SELECT * FROM gained WHERE back = 1
)
SELECT rsn, team, ehb, CAST(delta_ehb AS DOUBLE) AS delta_ehb, CAST(cumulative_ehb AS DOUBLE) AS cumulative_ehb, ehp, CAST(delta_ehp AS DOUBLE) AS delta_ehp, CAST(cumulative_ehp AS DOUBLE) AS cumulative_ehp, ehc, CAST(delta_ehc AS DOUBLE) AS delta_ehc, CAST(cumulative_ehc AS DOUBLE) AS cumulative_ehc,
       strftime(created_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS created_date
FROM latest
