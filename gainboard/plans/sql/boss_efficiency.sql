-- ehb per player: gains over scored boss metrics divided by their rates.
WITH long AS (
  SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, ehp AS hours,
         rank, snapshot_date, created_date FROM skilling
  UNION ALL
  SELECT id, player_id, 'boss', boss_name, kills, ehb, rank, snapshot_date, created_date FROM bossing
  UNION ALL
  SELECT id, player_id, 'clue', clue_type, clue_completions, CAST(NULL AS DOUBLE), rank, snapshot_date,
         created_date FROM clues
), joined AS (
  SELECT l.*, p.rsn, p.team FROM long l JOIN players p ON l.player_id = p.id WHERE l.metric IS NOT NULL
), stepped AS (
  SELECT *,
         coalesce(reading - lag(reading) OVER w, 0) AS delta,
         row_number() OVER (PARTITION BY rsn, family, metric ORDER BY created_date DESC NULLS FIRST, id DESC) AS back
  FROM joined
  WINDOW w AS (PARTITION BY rsn, family, metric ORDER BY created_date ASC NULLS LAST, id ASC)
), gains AS (
  SELECT rsn, team, family, metric, CAST(sum(delta) OVER (PARTITION BY rsn, family, metric) AS BIGINT) AS gain, back
  FROM stepped
), series AS (
  SELECT rsn, team, family, metric, gain FROM gains WHERE back = 1
), rated AS (
  SELECT s.*, r.rate, r.family IS NOT NULL AS rate_known,
    CASE s.family
      WHEN 'boss' THEN contains(s.metric, 'Tempoross') OR contains(s.metric, 'Wintertodt')
                       OR contains(s.metric, 'Zalcano') OR contains(s.metric, 'Guardians Of The Rift')
      WHEN 'skill' THEN contains(s.metric, 'Overall') OR contains(s.metric, 'Hitpoints') OR contains(s.metric, 'Magic')
      WHEN 'clue' THEN contains(s.metric, 'All') OR contains(s.metric, 'Beginner')
    END AS excluded
  FROM series s LEFT JOIN (SELECT DISTINCT family, metric, rate FROM rates) r
    ON r.family = s.family AND r.metric = s.metric
), scores AS (
  SELECT rsn, team, family,
         CASE WHEN count(*) FILTER (WHERE NOT excluded) = 0 THEN 0.0
              WHEN count(*) FILTER (WHERE NOT excluded AND (rate IS NULL OR rate = 0)) > 0 THEN NULL
              ELSE sum(gain / rate) FILTER (WHERE NOT excluded) END AS score
  FROM rated GROUP BY rsn, team, family
)
SELECT rsn, team, CAST(score AS DOUBLE) AS ehb FROM scores WHERE family = 'boss'
