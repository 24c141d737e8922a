-- Missing, unranked and rank-less readings per metric.
WITH long AS (
  SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, ehp AS hours,
         rank, snapshot_date, created_date FROM skilling
  UNION ALL
  SELECT id, player_id, 'boss', boss_name, kills, ehb, rank, snapshot_date, created_date FROM bossing
  UNION ALL
  SELECT id, player_id, 'clue', clue_type, clue_completions, CAST(NULL AS DOUBLE), rank, snapshot_date,
         created_date FROM clues
)
SELECT family, metric, count(*) AS n_rows, count(*) FILTER (WHERE reading IS NULL) AS n_null,
       count(*) FILTER (WHERE reading = -1) AS n_unranked, count(*) FILTER (WHERE rank IS NULL) AS n_null_rank
FROM long GROUP BY family, metric
