-- Latest row of every (rsn, boss_name) series with its last change and gain.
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
)
SELECT rsn, team, boss_name, kills, CAST(delta_kills AS BIGINT) AS delta_kills, CAST(cumulative_kills AS BIGINT) AS cumulative_kills, ehb, CAST(delta_ehb AS DOUBLE) AS delta_ehb, CAST(cumulative_ehb AS DOUBLE) AS cumulative_ehb, created_date
FROM latest
