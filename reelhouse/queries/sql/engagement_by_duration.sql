SELECT CASE WHEN length_seconds IS NULL THEN 'unknown' WHEN length_seconds <= 60 THEN 'clip'
            WHEN length_seconds <= 240 THEN 'short' WHEN length_seconds <= 1200 THEN 'medium'
            WHEN length_seconds <= 3600 THEN 'long' ELSE 'very_long' END AS band,
  count(*) AS n_videos, median(views)::DOUBLE AS median_views,
  sum(likes) FILTER (views IS NOT NULL) / nullif(sum(views) FILTER (likes IS NOT NULL), 0) AS like_rate,
  sum(comments) FILTER (views IS NOT NULL) / nullif(sum(views) FILTER (comments IS NOT NULL), 0) AS comment_rate
FROM current_videos GROUP BY band
