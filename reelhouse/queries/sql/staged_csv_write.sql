SELECT nullif(video_id, '') AS video_id, nullif(title, '') AS title,
  nullif(publishedAt, '') AS publishedAt, nullif(duration, '') AS duration,
  total_seconds AS duration_total_seconds,
  nullif(viewCount, '') AS viewCount, nullif(likeCount, '') AS likeCount,
  nullif(commentCount, '') AS commentCount
FROM staged
