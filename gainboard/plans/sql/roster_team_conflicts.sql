-- Stored players listed on another team than the stored one.
WITH flat AS (
  SELECT d.doc_id, d.fetched_at, d.competition_id, CAST(u.pos - 1 AS INTEGER) AS pos,
         u.e.participation.player.display_name AS rsn, u.e.participation.data.team_name AS team,
         u.e.participation.player.build AS build
  FROM roster_docs d,
       LATERAL (SELECT unnest(d.participations) AS e, unnest(generate_series(1, len(d.participations))) AS pos) u
  WHERE d.participations IS NOT NULL
)
SELECT p.id AS player_id, p.rsn, p.team AS stored_team, f.team AS landed_team,
       count(*) AS n_entries, min(f.doc_id) AS first_doc_id
FROM flat f JOIN players p ON f.rsn = p.rsn
WHERE f.team IS DISTINCT FROM p.team
GROUP BY 1, 2, 3, 4
