-- Wide bossing report: one row per (rsn, team), one cell per boss_name in first-appearance order.
WITH joined AS (
  SELECT f.id, f.boss_name, f.kills, f.ehb, f.created_date, p.rsn, p.team
  FROM bossing f JOIN players p ON f.player_id = p.id
  WHERE f.boss_name IS NOT NULL
), stepped AS (
  SELECT *,
         coalesce(kills - lag(kills) OVER w, 0) AS delta_kills,
         coalesce(ehb - lag(ehb) OVER w, 0) AS delta_ehb,
         row_number() OVER (PARTITION BY rsn, boss_name ORDER BY created_date DESC NULLS FIRST, id DESC) AS back
  FROM joined
  WINDOW w AS (PARTITION BY rsn, boss_name ORDER BY created_date ASC NULLS LAST, id ASC)
), gained AS (
  SELECT *,
         sum(delta_kills) OVER w AS cumulative_kills,
         sum(delta_ehb) OVER w AS cumulative_ehb
  FROM stepped
  WINDOW w AS (PARTITION BY rsn, boss_name ORDER BY created_date ASC NULLS LAST, id ASC ROWS UNBOUNDED PRECEDING)
), latest AS (
  SELECT * FROM gained WHERE back = 1
), sorted AS (
  SELECT boss_name, row_number() OVER (ORDER BY team ASC NULLS LAST, rsn, boss_name, created_date ASC NULLS LAST, id ASC) AS rn
  FROM joined
), metrics AS (
  SELECT boss_name, row_number() OVER (ORDER BY min(rn)) AS position FROM sorted GROUP BY boss_name
), report_rows AS (
  SELECT DISTINCT rsn, team FROM latest
)
SELECT r.rsn, r.team, list({'boss_name': m.boss_name, 'kills': CAST(l.kills AS BIGINT), 'delta_kills': CAST(l.delta_kills AS BIGINT), 'cumulative_kills': CAST(l.cumulative_kills AS BIGINT), 'ehb': CAST(l.ehb AS DOUBLE), 'delta_ehb': CAST(l.delta_ehb AS DOUBLE), 'cumulative_ehb': CAST(l.cumulative_ehb AS DOUBLE), 'created_date': strftime(l.created_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')} ORDER BY m.position) AS cells
FROM report_rows r CROSS JOIN metrics m
LEFT JOIN latest l ON l.rsn = r.rsn AND l.team IS NOT DISTINCT FROM r.team AND l.boss_name = m.boss_name
GROUP BY r.rsn, r.team
