SELECT handle, n AS n_videos, total::BIGINT AS total_views, max(views) / total AS top_share,
  min(n - i + 1) FILTER (5 * from_top >= 4 * total) AS n_for_80_percent,
  sum((2 * i - n - 1) * views::HUGEINT) / (n * total) AS gini
FROM (
  SELECT handle, views, count(*) OVER (PARTITION BY handle) AS n, sum(views) OVER (PARTITION BY handle) AS total,
    row_number() OVER (PARTITION BY handle ORDER BY views, video_id) AS i,
    sum(views) OVER (PARTITION BY handle ORDER BY views DESC, video_id DESC) AS from_top
  FROM current_videos WHERE views IS NOT NULL)
WHERE total > 0
GROUP BY handle, n, total
