-- Every skill row of the player with the smallest id.
SELECT * FROM skilling WHERE player_id = (SELECT min(id) FROM players)
