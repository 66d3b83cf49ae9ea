SELECT row_id, handle, snapshot_date,
  video_id, title, publishedAt, duration, viewCount, likeCount, commentCount,
  hours, minutes, seconds, total_seconds
FROM staged
