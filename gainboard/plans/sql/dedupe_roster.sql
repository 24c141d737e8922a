-- First occurrence of every exact name.
WITH flat AS (
  SELECT d.doc_id, d.fetched_at, d.competition_id, CAST(u.pos - 1 AS INTEGER) AS pos,
         u.e.participation.player.display_name AS rsn, u.e.participation.data.team_name AS team,
         u.e.participation.player.build AS build
  FROM roster_docs d,
       LATERAL (SELECT unnest(d.participations) AS e, unnest(generate_series(1, len(d.participations))) AS pos) u
  WHERE d.participations IS NOT NULL
), firsts AS (
  SELECT rsn, arg_min(team, (doc_id, pos)) AS team, arg_min(build, (doc_id, pos)) AS build,
         min((doc_id, pos)) AS k, arg_min(fetched_at, (doc_id, pos)) AS fetched_at
  FROM flat WHERE rsn IS NOT NULL GROUP BY rsn
)
SELECT rsn, team, build, k[1] AS doc_id, k[2] AS pos FROM firsts
