-- Latest row of every (rsn, clue_type) series with its last change and gain.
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
)
SELECT rsn, team, clue_type, clue_completions, CAST(delta_clue_completions AS BIGINT) AS delta_clue_completions, CAST(cumulative_clue_completions AS BIGINT) AS cumulative_clue_completions, created_date
FROM latest
