SELECT video_id, row_number() OVER video AS version, title, duration, snapshot_date AS valid_from,
  lead(snapshot_date) OVER video AS valid_to, valid_to IS NULL AS is_current
FROM (
  SELECT * FROM video_days
  WINDOW days AS (PARTITION BY video_id ORDER BY snapshot_date)
  QUALIFY row_number() OVER days = 1
    OR title IS DISTINCT FROM lag(title) OVER days OR duration IS DISTINCT FROM lag(duration) OVER days)
WINDOW video AS (PARTITION BY video_id ORDER BY snapshot_date)
