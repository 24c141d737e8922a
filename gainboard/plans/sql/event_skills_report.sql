-- Wide event skills report: one row per (rsn, team), one cell per skill_name in first-appearance order.
WITH joined AS (
  SELECT f.id, f.skill_name, f.exp, f.created_date, p.rsn, p.team
  FROM skilling f JOIN players p ON f.player_id = p.id
  WHERE f.skill_name IS NOT NULL AND lower(f.skill_name) IN ('firemaking', 'agility', 'mining', 'slayer')
), stepped AS (
  SELECT *,
         coalesce(exp - lag(exp) OVER w, 0) AS delta_exp,
         row_number() OVER (PARTITION BY rsn, skill_name ORDER BY created_date DESC NULLS FIRST, id DESC) AS back
  FROM joined
  WINDOW w AS (PARTITION BY rsn, skill_name ORDER BY created_date ASC NULLS LAST, id ASC)
), gained AS (
  SELECT *,
         sum(delta_exp) OVER w AS cumulative_exp
  FROM stepped
  WINDOW w AS (PARTITION BY rsn, skill_name ORDER BY created_date ASC NULLS LAST, id ASC ROWS UNBOUNDED PRECEDING)
), latest AS (
  SELECT * FROM gained WHERE back = 1
), sorted AS (
  SELECT skill_name, row_number() OVER (ORDER BY team ASC NULLS LAST, rsn, skill_name, created_date ASC NULLS LAST, id ASC) AS rn
  FROM joined
), metrics AS (
  SELECT skill_name, row_number() OVER (ORDER BY min(rn)) AS position FROM sorted GROUP BY skill_name
), report_rows AS (
  SELECT DISTINCT rsn, team FROM latest
)
SELECT r.rsn, r.team, list({'skill_name': m.skill_name, 'cumulative_exp': CAST(l.cumulative_exp AS BIGINT), 'created_date': strftime(l.created_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')} ORDER BY m.position) AS cells
FROM report_rows r CROSS JOIN metrics m
LEFT JOIN latest l ON l.rsn = r.rsn AND l.team IS NOT DISTINCT FROM r.team AND l.skill_name = m.skill_name
GROUP BY r.rsn, r.team
