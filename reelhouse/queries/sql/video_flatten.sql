SELECT response_id, item_pos, run_id,
  video_id, title, publishedAt, duration, viewCount, likeCount, commentCount, complete
FROM video_items
