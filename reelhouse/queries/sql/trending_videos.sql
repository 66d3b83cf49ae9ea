WITH ranked AS (
  SELECT t.snapshot_date,
    row_number() OVER (PARTITION BY t.snapshot_date ORDER BY t.views - y.views DESC, t.video_id) AS place,
    t.video_id, t.handle, t.title, t.views - y.views AS gain
  FROM video_days t JOIN video_days y ON y.video_id = t.video_id AND y.snapshot_date = t.snapshot_date - 1
  WHERE t.views > y.views QUALIFY place <= 100
)
SELECT t.*, y.place AS previous_place
FROM ranked t LEFT JOIN ranked y ON y.video_id = t.video_id AND y.snapshot_date = t.snapshot_date - 1
