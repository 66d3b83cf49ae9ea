SELECT response_id, item_pos, run_id, fetched_at::DATE AS snapshot_date,
  video_id, title, publishedAt, duration, viewCount, likeCount, commentCount
FROM video_items QUALIFY bool_and(complete) OVER (PARTITION BY response_id)
