WITH observations AS (SELECT video_id, snapshot_date, views FROM video_days WHERE views IS NOT NULL)
SELECT t.video_id, handle, target_date, b.snapshot_date AS before_date, a.snapshot_date AS after_date,
  CASE WHEN before_date = after_date THEN b.views
       ELSE b.views + (a.views - b.views) * (target_date - before_date) / (after_date - before_date)
  END::DOUBLE AS views_day7
FROM (SELECT video_id, handle, published_at::DATE + 7 AS target_date FROM current_videos WHERE published_at IS NOT NULL) t
ASOF JOIN observations b ON b.video_id = t.video_id AND target_date >= b.snapshot_date
ASOF JOIN observations a ON a.video_id = t.video_id AND target_date <= a.snapshot_date
