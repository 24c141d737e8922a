-- Distinct names equal when case is ignored.
WITH flat AS (
  SELECT d.doc_id, d.fetched_at, d.competition_id, CAST(u.pos - 1 AS INTEGER) AS pos,
         u.e.participation.player.display_name AS rsn, u.e.participation.data.team_name AS team,
         u.e.participation.player.build AS build
  FROM roster_docs d,
       LATERAL (SELECT unnest(d.participations) AS e, unnest(generate_series(1, len(d.participations))) AS pos) u
  WHERE d.participations IS NOT NULL
), names AS (
  SELECT rsn, bool_or(registered) AS registered FROM (
    SELECT rsn, true AS registered FROM players
    UNION ALL SELECT rsn, false FROM flat WHERE rsn IS NOT NULL
  ) GROUP BY rsn
)
SELECT lower(rsn) AS folded, rsn, registered FROM names
WHERE lower(rsn) IN (SELECT lower(rsn) FROM names GROUP BY 1 HAVING count(*) > 1)
