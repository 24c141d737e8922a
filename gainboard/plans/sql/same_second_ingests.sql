-- Players stored more than once within one second.
SELECT player_id, created_date, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM stats WHERE created_date IS NOT NULL
GROUP BY player_id, created_date HAVING count(*) >= 2
