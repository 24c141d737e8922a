-- Latest row of every (rsn, skill_name) series with its last change and gain.
WITH joined AS (
  SELECT f.id, f.skill_name, f.exp, f.ehp, f.created_date, p.rsn, p.team
  FROM skilling f JOIN players p ON f.player_id = p.id
  WHERE f.skill_name IS NOT NULL
), stepped AS (
  SELECT *,
         coalesce(exp - lag(exp) OVER w, 0) AS delta_exp,
         coalesce(ehp - lag(ehp) OVER w, 0) AS delta_ehp,
         row_number() OVER (PARTITION BY rsn, skill_name ORDER BY created_date DESC NULLS FIRST, id DESC) AS back
  FROM joined
  WINDOW w AS (PARTITION BY rsn, skill_name ORDER BY created_date ASC NULLS LAST, id ASC)
), gained AS (
  SELECT *,
         sum(delta_exp) OVER w AS cumulative_exp,
         sum(delta_ehp) OVER w AS cumulative_ehp
  FROM stepped
  WINDOW w AS (PARTITION BY rsn, skill_name ORDER BY created_date ASC NULLS LAST, id ASC ROWS UNBOUNDED PRECEDING)
), latest AS (
  SELECT * FROM gained WHERE back = 1
)
SELECT rsn, team, skill_name, exp, CAST(delta_exp AS BIGINT) AS delta_exp, CAST(cumulative_exp AS BIGINT) AS cumulative_exp, ehp, CAST(delta_ehp AS DOUBLE) AS delta_ehp, CAST(cumulative_ehp AS DOUBLE) AS cumulative_ehp, created_date
FROM latest
