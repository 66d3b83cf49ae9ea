SELECT nullif(video_id, '') AS video_id, nullif(title, '') AS title,
  nullif(publishedAt, '') AS publishedAt, nullif(duration, '') AS duration,
  nullif(viewCount, '') AS viewCount, nullif(likeCount, '') AS likeCount,
  nullif(commentCount, '') AS commentCount, hours, minutes, seconds, total_seconds
FROM staged WHERE total_seconds IS NULL
