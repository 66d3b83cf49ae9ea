SELECT CASE WHEN snapshot_date = (SELECT max(snapshot_date) FROM landing_videos) THEN 2 ELSE 1 END AS publication,
  nullif(video_id, '') AS video_id, nullif(title, '') AS title,
  nullif(publishedAt, '') AS publishedAt, duration, total_seconds AS duration_total_seconds,
  nullif(viewCount, '') AS viewCount, nullif(likeCount, '') AS likeCount,
  nullif(commentCount, '') AS commentCount
FROM staged
