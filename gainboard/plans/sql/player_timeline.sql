-- Per player and UTC day with stored rows: the efficiency scores and the
-- account totals as they stood at the end of that day.  Stated as a replay:
-- every day re-scores the player's history cut at the end of that day.
WITH long AS (
  SELECT id, player_id, 'skill' AS family, skill_name AS metric, exp AS reading, created_date FROM skilling
  UNION ALL
  SELECT id, player_id, 'boss', boss_name, kills, created_date FROM bossing
  UNION ALL
  SELECT id, player_id, 'clue', clue_type, clue_completions, created_date FROM clues
), joined AS (
  SELECT l.*, p.rsn, p.team FROM long l JOIN players p ON l.player_id = p.id
  WHERE l.metric IS NOT NULL AND l.created_date IS NOT NULL
), acct AS (
  SELECT s.id, s.ehb, s.ehp, s.ehc, s.created_date, p.rsn, p.team
  FROM stats s JOIN players p ON s.player_id = p.id WHERE s.created_date IS NOT NULL
), day_rows AS (
  SELECT rsn, team, id, family AS kind, created_date, CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS day
  FROM joined
  UNION ALL
  SELECT rsn, team, id, 'stats', created_date, CAST(created_date AT TIME ZONE 'UTC' AS DATE) FROM acct
), days AS (
  SELECT rsn, day, team FROM (
    SELECT *, row_number() OVER (PARTITION BY rsn, day
                                 ORDER BY created_date DESC, id DESC, kind DESC, team DESC NULLS LAST) AS k
    FROM day_rows) WHERE k = 1
), cut AS (
  SELECT d.day, j.* FROM days d JOIN joined j
    ON j.rsn = d.rsn AND CAST(j.created_date AT TIME ZONE 'UTC' AS DATE) <= d.day
), stepped AS (
  SELECT *, coalesce(reading - lag(reading) OVER w, 0) AS delta
  FROM cut WINDOW w AS (PARTITION BY day, rsn, family, metric ORDER BY created_date, id)
), series AS (
  SELECT day, rsn, family, metric, CAST(sum(delta) AS BIGINT) AS gain FROM stepped GROUP BY ALL
), rated AS (
  SELECT s.*, r.rate,
    CASE s.family
      WHEN 'boss' THEN contains(s.metric, 'Tempoross') OR contains(s.metric, 'Wintertodt')
                       OR contains(s.metric, 'Zalcano') OR contains(s.metric, 'Guardians Of The Rift')
      WHEN 'skill' THEN contains(s.metric, 'Overall') OR contains(s.metric, 'Hitpoints') OR contains(s.metric, 'Magic')
      WHEN 'clue' THEN contains(s.metric, 'All') OR contains(s.metric, 'Beginner')
    END AS excluded
  FROM series s LEFT JOIN (SELECT DISTINCT family, metric, rate FROM rates) r
    ON r.family = s.family AND r.metric = s.metric
), scores AS (
  SELECT day, rsn, family,
         CASE WHEN count(*) FILTER (WHERE NOT excluded) = 0 THEN 0.0
              WHEN count(*) FILTER (WHERE NOT excluded AND (rate IS NULL OR rate = 0)) > 0 THEN NULL
              ELSE sum(gain / rate) FILTER (WHERE NOT excluded) END AS score
  FROM rated GROUP BY day, rsn, family
), totals AS (
  SELECT day, rsn, ehb, ehp, ehc FROM (
    SELECT d.day, d.rsn, a.ehb, a.ehp, a.ehc,
           row_number() OVER (PARTITION BY d.rsn, d.day ORDER BY a.created_date DESC, a.id DESC) AS k
    FROM days d JOIN acct a ON a.rsn = d.rsn AND CAST(a.created_date AT TIME ZONE 'UTC' AS DATE) <= d.day)
  WHERE k = 1
)
SELECT d.rsn, d.team, d.day,
       CAST(max(s.score) FILTER (WHERE s.family = 'skill') AS DOUBLE) AS ehp,
       CAST(max(s.score) FILTER (WHERE s.family = 'boss') AS DOUBLE) AS ehb,
       CAST(max(s.score) FILTER (WHERE s.family = 'clue') AS DOUBLE) AS ehc,
       any_value(t.ehb) AS account_ehb, any_value(t.ehp) AS account_ehp, any_value(t.ehc) AS account_ehc
FROM days d
LEFT JOIN scores s ON s.rsn = d.rsn AND s.day = d.day
LEFT JOIN totals t ON t.rsn = d.rsn AND t.day = d.day
GROUP BY d.rsn, d.team, d.day
