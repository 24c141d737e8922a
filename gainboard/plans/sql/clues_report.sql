-- Wide clues report: one row per (rsn, team), one cell per clue_type in first-appearance order.
WITH joined AS (
  SELECT f.id, f.clue_type, f.clue_completions, f.created_date, p.rsn, p.team
  FROM clues f JOIN players p ON f.player_id = p.id
  WHERE f.clue_type IS NOT NULL
), stepped AS (
  SELECT *,
         coalesce(clue_completions - lag(clue_completions) OVER w, 0) AS delta_clue_completions,
         row_number() OVER (PARTITION BY rsn, clue_type ORDER BY created_date DESC NULLS FIRST, id DESC) AS back
  FROM joined
  WINDOW w AS (PARTITION BY rsn, clue_type ORDER BY created_date ASC NULLS LAST, id ASC)
), gained AS (
  SELECT *,
         sum(delta_clue_completions) OVER w AS cumulative_clue_completions
  FROM stepped
  WINDOW w AS (PARTITION BY rsn, clue_type ORDER BY created_date ASC NULLS LAST, id ASC ROWS UNBOUNDED PRECEDING)
), latest AS (
  SELECT * FROM gained WHERE back = 1
), sorted AS (
  SELECT clue_type, row_number() OVER (ORDER BY team ASC NULLS LAST, rsn, clue_type, created_date ASC NULLS LAST, id ASC) AS rn
  FROM joined
), metrics AS (
  SELECT clue_type, row_number() OVER (ORDER BY min(rn)) AS position FROM sorted GROUP BY clue_type
), report_rows AS (
  SELECT DISTINCT rsn, team FROM latest
)
SELECT r.rsn, r.team, list({'clue_type': m.clue_type, 'clue_completions': CAST(l.clue_completions AS BIGINT), 'delta_clue_completions': CAST(l.delta_clue_completions AS BIGINT), 'cumulative_clue_completions': CAST(l.cumulative_clue_completions AS BIGINT), 'created_date': strftime(l.created_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')} ORDER BY m.position) AS cells
FROM report_rows r CROSS JOIN metrics m
LEFT JOIN latest l ON l.rsn = r.rsn AND l.team IS NOT DISTINCT FROM r.team AND l.clue_type = m.clue_type
GROUP BY r.rsn, r.team
