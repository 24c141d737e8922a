-- Rates implied by upstream hours beside the hand-kept rates.
WITH long AS (
  SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, ehp AS hours,
         rank, snapshot_date, created_date FROM skilling
  UNION ALL
  SELECT id, player_id, 'boss', boss_name, kills, ehb, rank, snapshot_date, created_date FROM bossing
  UNION ALL
  SELECT id, player_id, 'clue', clue_type, clue_completions, CAST(NULL AS DOUBLE), rank, snapshot_date,
         created_date FROM clues
), implied AS (
  SELECT family, metric, sum(CAST(reading AS DOUBLE)) / sum(hours) AS implied_rate, count(*) AS n_rows
  FROM long WHERE family IN ('skill', 'boss') AND reading > 0 AND hours > 0
  GROUP BY family, metric
)
SELECT i.*, r.rate AS given_rate
FROM implied i LEFT JOIN (SELECT DISTINCT family, metric, rate FROM rates) r
  ON r.family = i.family AND r.metric = i.metric
