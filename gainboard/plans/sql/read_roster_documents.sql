-- Roster fetches with their list length and failure flag.
SELECT doc_id, fetched_at, competition_id, CAST(len(participations) AS INTEGER) AS n_participations,
       participations IS NULL AS failed
FROM roster_docs
