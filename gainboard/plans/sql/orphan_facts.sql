-- Fact rows whose player is not stored, per table and player id.
WITH facts AS (
  SELECT 'stats' AS table_name, player_id, created_date FROM stats
  UNION ALL SELECT 'skilling', player_id, created_date FROM skilling
  UNION ALL SELECT 'bossing', player_id, created_date FROM bossing
  UNION ALL SELECT 'clues', player_id, created_date FROM clues
)
SELECT table_name, player_id, count(*) AS n_rows, min(created_date) AS first_created
FROM facts WHERE player_id NOT IN (SELECT id FROM players)
GROUP BY table_name, player_id
