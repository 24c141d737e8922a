-- Players per team and how many have a stored snapshot.
SELECT team, count(*) AS n_players,
       count(*) FILTER (WHERE id IN (SELECT player_id FROM stats)) AS n_with_snapshots
FROM players GROUP BY team
