SELECT video_id, fetched_at, title, views,
  CASE WHEN regexp_full_match(likeCount, '[0-9]{1,12}') THEN likeCount::BIGINT END AS likes,
  CASE WHEN regexp_full_match(commentCount, '[0-9]{1,12}') THEN commentCount::BIGINT END AS comments,
  count(*) OVER (PARTITION BY video_id) AS n_observations,
  views - first_value(views) OVER (PARTITION BY video_id ORDER BY response_id) AS view_gain
FROM (
  SELECT * FROM video_items WHERE video_id IS NOT NULL
  QUALIFY item_pos = min(item_pos) OVER (PARTITION BY response_id, video_id))
QUALIFY response_id = max(response_id) OVER (PARTITION BY video_id)
