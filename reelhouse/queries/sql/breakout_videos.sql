SELECT video_id, handle, title, views, median(views) OVER earlier::DOUBLE AS baseline, views / baseline AS ratio
FROM current_videos WHERE views IS NOT NULL AND published_at IS NOT NULL
WINDOW earlier AS (PARTITION BY handle ORDER BY published_at, video_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 5 AND baseline > 0 AND views >= 5 * baseline
