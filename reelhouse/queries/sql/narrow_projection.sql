SELECT video_id, title, publishedAt, duration, total_seconds AS duration_total_seconds,
  viewCount, likeCount, commentCount
FROM staged
