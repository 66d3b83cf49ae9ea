SELECT isodow(published_at)::INT AS weekday, hour(published_at)::INT AS hour, count(*) AS n_videos,
  count(DISTINCT handle) AS n_channels, avg(relative_views) AS mean_relative_views
FROM (
  SELECT *, views / nullif(avg(views) OVER (PARTITION BY handle), 0) AS relative_views
  FROM current_videos WHERE views IS NOT NULL AND published_at IS NOT NULL)
GROUP BY ALL
