SELECT CASE grouping(handle, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'channel'
       ELSE 'all' END AS level,
  handle, year, month, count(*) AS n_videos,
  coalesce(sum(length_seconds), 0)::BIGINT AS total_seconds, coalesce(sum(views), 0)::BIGINT AS views
FROM (SELECT *, year(published_at)::INT AS year, month(published_at)::INT AS month FROM current_videos)
WHERE published_at IS NOT NULL
GROUP BY ROLLUP (handle, year, month)
