WITH facts AS (
    SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, created_date FROM skilling
    UNION ALL SELECT id, player_id, 'boss', boss_name, kills, created_date FROM bossing
    UNION ALL SELECT id, player_id, 'clue', clue_type, clue_completions, created_date FROM clues
), counted AS (
    SELECT f.*, p.team FROM facts f JOIN players p ON p.id = f.player_id WHERE metric IS NOT NULL AND f.created_date IS NOT NULL
), steps AS (
    SELECT *, coalesce(reading - lag(reading) OVER w, 0) AS delta
    FROM counted WINDOW w AS (PARTITION BY player_id, family, metric ORDER BY created_date, id)
), moments AS (
    SELECT player_id, team, family, metric, created_date AS stored_at, sum(delta) AS delta FROM steps GROUP BY ALL
), points AS (
    SELECT *, sum(delta) OVER (PARTITION BY player_id, family, metric ORDER BY stored_at) AS gain FROM moments
), lines AS (
    SELECT *, lead(stored_at) OVER w AS next_stored_at, lead(gain) OVER w AS next_gain
    FROM points WINDOW w AS (PARTITION BY player_id, family, metric ORDER BY stored_at)
), midnights AS (
    SELECT unnest(generate_series(date_trunc('day', min(stored_at)), max(stored_at), INTERVAL 1 DAY)) AS midnight FROM points
)
SELECT team, family, metric, midnight, count(*) AS n_players,
       sum(CASE WHEN next_stored_at IS NULL THEN gain ELSE gain + (next_gain - gain)
           * (epoch_us(midnight) - epoch_us(stored_at)) / (epoch_us(next_stored_at) - epoch_us(stored_at)) END)::DOUBLE AS gain
FROM lines JOIN midnights ON midnight >= stored_at AND (next_stored_at IS NULL OR midnight < next_stored_at)
GROUP BY ALL
