-- Runs of successive fetches that list a name with the same team.
WITH fetches AS (
    SELECT doc_id, competition_id, fetched_at, participations,
           row_number() OVER w AS turn, lead(fetched_at) OVER w AS next_at
    FROM roster_docs WHERE participations IS NOT NULL
    WINDOW w AS (PARTITION BY competition_id ORDER BY fetched_at, doc_id)
), entries AS (
    SELECT * EXCLUDE (participations), unnest(participations) AS p, generate_subscripts(participations, 1) AS pos FROM fetches
), listed AS (
    SELECT DISTINCT ON (doc_id, p.participation.player.display_name)
           competition_id, p.participation.player.display_name AS rsn, p.participation.data.team_name AS team,
           doc_id, fetched_at, turn, next_at
    FROM entries WHERE p.participation.player.display_name IS NOT NULL
    ORDER BY doc_id, p.participation.player.display_name, pos
), grouped AS (
    -- Turns in unbroken succession keep the same distance to their number among those with the same team.
    SELECT *, turn - row_number() OVER (PARTITION BY competition_id, rsn, team ORDER BY turn) AS span FROM listed
)
SELECT competition_id, rsn, team, arg_min(doc_id, turn) AS first_doc_id, min(fetched_at) AS joined_at,
       arg_max(doc_id, turn) AS last_doc_id, max(fetched_at) AS last_seen_at, count(*) AS n_fetches,
       CASE WHEN max(turn) < (SELECT max(turn) FROM fetches f WHERE f.competition_id = grouped.competition_id)
            THEN arg_max(next_at, turn) END AS left_at
FROM grouped GROUP BY competition_id, rsn, team, span
