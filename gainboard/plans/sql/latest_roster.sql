-- Members of each competition's most recent successful fetch.
WITH flat AS (
  SELECT d.doc_id, d.fetched_at, d.competition_id, CAST(u.pos - 1 AS INTEGER) AS pos,
         u.e.participation.player.display_name AS rsn, u.e.participation.data.team_name AS team,
         u.e.participation.player.build AS build
  FROM roster_docs d,
       LATERAL (SELECT unnest(d.participations) AS e, unnest(generate_series(1, len(d.participations))) AS pos) u
  WHERE d.participations IS NOT NULL
), latest AS (
  SELECT competition_id, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id
  FROM roster_docs WHERE participations IS NOT NULL GROUP BY competition_id
)
SELECT f.competition_id, f.doc_id, f.rsn, arg_min(f.team, f.pos) AS team, arg_min(f.build, f.pos) AS build,
       min(f.pos) AS pos
FROM flat f JOIN latest l ON f.doc_id = l.doc_id
WHERE f.rsn IS NOT NULL
GROUP BY f.competition_id, f.doc_id, f.rsn
