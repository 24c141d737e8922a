-- Totals rows repeating the previous snapshot time.
SELECT id, player_id, snapshot_date, created_date, previous_id FROM (
  SELECT *, lag(snapshot_date) OVER w AS previous_snapshot, lag(id) OVER w AS previous_id
  FROM stats WINDOW w AS (PARTITION BY player_id ORDER BY created_date ASC NULLS LAST, id ASC)
) WHERE snapshot_date IS NOT NULL AND snapshot_date = previous_snapshot
