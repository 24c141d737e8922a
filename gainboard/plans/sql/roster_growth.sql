-- Entries, names and first-time names of every successful fetch.
WITH flat AS (
  SELECT d.doc_id, d.fetched_at, d.competition_id, CAST(u.pos - 1 AS INTEGER) AS pos,
         u.e.participation.player.display_name AS rsn, u.e.participation.data.team_name AS team,
         u.e.participation.player.build AS build
  FROM roster_docs d,
       LATERAL (SELECT unnest(d.participations) AS e, unnest(generate_series(1, len(d.participations))) AS pos) u
  WHERE d.participations IS NOT NULL
), firsts AS (
  SELECT competition_id, rsn, min(doc_id) AS first_doc FROM flat WHERE rsn IS NOT NULL GROUP BY 1, 2
)
SELECT d.doc_id, d.competition_id, d.fetched_at, CAST(len(d.participations) AS BIGINT) AS n_entries,
       (SELECT count(DISTINCT rsn) FROM flat f WHERE f.doc_id = d.doc_id) AS n_names,
       (SELECT count(*) FROM firsts x WHERE x.first_doc = d.doc_id) AS n_new_names
FROM roster_docs d WHERE d.participations IS NOT NULL
