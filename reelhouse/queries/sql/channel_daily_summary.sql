SELECT handle, snapshot_date, count(*) AS n_videos, sum(length_seconds)::BIGINT AS total_seconds,
  sum(v.views)::BIGINT AS views, sum(v.likes)::BIGINT AS likes, sum(v.comments)::BIGINT AS comments,
  count(*) - count(v.likes) AS n_likes_hidden, median(v.views)::DOUBLE AS median_views
FROM snapshot_videos v GROUP BY handle, snapshot_date
