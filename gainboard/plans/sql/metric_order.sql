-- Column order of each wide report.
WITH long AS (
  SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, ehp AS hours,
         rank, snapshot_date, created_date FROM skilling
  UNION ALL
  SELECT id, player_id, 'boss', boss_name, kills, ehb, rank, snapshot_date, created_date FROM bossing
  UNION ALL
  SELECT id, player_id, 'clue', clue_type, clue_completions, CAST(NULL AS DOUBLE), rank, snapshot_date,
         created_date FROM clues
), joined AS (
  SELECT l.family, l.metric, l.created_date, l.id, p.rsn, p.team
  FROM long l JOIN players p ON l.player_id = p.id WHERE l.metric IS NOT NULL
), sorted AS (
  SELECT family, metric,
         row_number() OVER (PARTITION BY family ORDER BY team ASC NULLS LAST, rsn, metric, created_date ASC NULLS LAST, id ASC) AS rn
  FROM joined
)
SELECT family, metric, CAST(row_number() OVER (PARTITION BY family ORDER BY min(rn)) AS INTEGER) AS position
FROM sorted GROUP BY family, metric
