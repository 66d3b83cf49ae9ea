SELECT handle, snapshot_date, n_rows, n_videos, n_staged,
  lag(snapshot_date) OVER channel AS previous_date, snapshot_date - previous_date - 1 AS missed_days,
  coalesce(10 * n_videos < 9 * lag(n_videos) OVER channel, false) AS shrunk,
  coalesce(min(first_row) OVER (channel ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < first_row, false)
    AS loaded_late
FROM (
  SELECT handle, snapshot_date, count(*) AS n_rows, count(DISTINCT video_id) AS n_videos,
    count(*) FILTER (starts_with(duration, 'PT')) AS n_staged, min(row_id) AS first_row
  FROM landing_videos GROUP BY ALL)
WINDOW channel AS (PARTITION BY handle ORDER BY snapshot_date)
