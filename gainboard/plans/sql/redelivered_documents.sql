-- Documents landed more than once.
SELECT doc_id, any_value(rsn) AS rsn, count(*) AS copies FROM snapshot_docs GROUP BY doc_id HAVING count(*) > 1
