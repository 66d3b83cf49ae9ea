SELECT tag, count(*) AS n_videos, count(DISTINCT channel_id) AS n_channels, sum(views)::BIGINT AS total_views,
  median(views)::DOUBLE AS median_views,
  first(video_id ORDER BY views DESC, video_id) FILTER (views IS NOT NULL) AS top_video_id
FROM video_tags GROUP BY tag
