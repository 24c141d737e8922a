-- Over the history as it stands once all landed documents are stored.
WITH facts AS (
    SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, created_date FROM skilling
    UNION ALL SELECT id, player_id, 'boss', boss_name, kills, created_date FROM bossing
    UNION ALL SELECT id, player_id, 'clue', clue_type, clue_completions, created_date FROM clues
), steps AS (
    SELECT *, coalesce(reading - lag(reading) OVER (PARTITION BY player_id, family, metric
                                                    ORDER BY created_date NULLS LAST, id), 0) AS delta
    FROM facts WHERE metric IS NOT NULL
), moments AS (
    SELECT DISTINCT player_id, created_date FROM steps WHERE created_date IS NOT NULL
), current_list AS (
    SELECT m.player_id, m.created_date, r.competition_id, arg_max(r.participations, (r.fetched_at, r.doc_id)) AS list
    FROM moments m JOIN roster_docs r ON r.fetched_at <= m.created_date AND r.participations IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT c.player_id, c.created_date, c.competition_id,
           list_filter(c.list, lambda e: e.participation.player.display_name = p.rsn) AS entries
    FROM current_list c JOIN players p ON p.id = c.player_id
)
SELECT competition_id, entries[1].participation.data.team_name AS team, family, metric,
       count(DISTINCT player_id) AS n_players, CAST(sum(delta) AS BIGINT) AS gain
FROM steps JOIN placed USING (player_id, created_date)
WHERE len(entries) > 0 GROUP BY ALL
