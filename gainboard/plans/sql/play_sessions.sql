WITH facts AS (
    SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, created_date FROM skilling
    UNION ALL SELECT id, player_id, 'boss', boss_name, kills, created_date FROM bossing
    UNION ALL SELECT id, player_id, 'clue', clue_type, clue_completions, created_date FROM clues
), steps AS (
    SELECT *, reading - lag(reading) OVER (PARTITION BY player_id, family, metric ORDER BY created_date, id) AS rise
    FROM facts WHERE metric IS NOT NULL AND created_date IS NOT NULL AND player_id IN (SELECT id FROM players)
), rises AS (
    SELECT * FROM steps WHERE rise > 0
), marked AS (
    SELECT *, coalesce(created_date - lag(created_date) OVER w >= INTERVAL 24 HOUR, true) AS opens
    FROM rises WINDOW w AS (PARTITION BY player_id ORDER BY created_date)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY player_id ORDER BY created_date RANGE UNBOUNDED PRECEDING) AS session FROM marked
), totals AS (
    SELECT player_id, session, family, metric, sum(rise)::BIGINT AS gain FROM numbered GROUP BY ALL
), spans AS (
    SELECT player_id, session, min(created_date) AS started_at, max(created_date) AS ended_at,
           count(DISTINCT created_date) AS n_snapshots
    FROM numbered GROUP BY ALL
)
SELECT player_id, started_at, ended_at, n_snapshots,
       list({'family': family, 'metric': metric, 'gain': gain} ORDER BY family, metric) AS gains
FROM spans JOIN totals USING (player_id, session) GROUP BY ALL
