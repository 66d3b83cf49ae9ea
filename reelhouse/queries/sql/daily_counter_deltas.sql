SELECT video_id, snapshot_date, handle, lag(snapshot_date) OVER video AS previous_date,
  snapshot_date - previous_date AS days, views - lag(views) OVER video AS view_gain,
  likes - lag(likes) OVER video AS like_gain, comments - lag(comments) OVER video AS comment_gain,
  view_gain / days AS views_per_day, coalesce(view_gain < 0 OR like_gain < 0 OR comment_gain < 0, false) AS fell
FROM video_days
WINDOW video AS (PARTITION BY video_id ORDER BY snapshot_date)
QUALIFY previous_date IS NOT NULL
