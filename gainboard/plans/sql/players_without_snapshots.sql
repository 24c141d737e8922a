-- Registered players without any stored snapshot.
SELECT id, rsn, team, created_date FROM players
WHERE id NOT IN (SELECT player_id FROM stats UNION SELECT player_id FROM skilling
                 UNION SELECT player_id FROM bossing UNION SELECT player_id FROM clues)
