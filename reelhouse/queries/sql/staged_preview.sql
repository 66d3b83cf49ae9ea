SELECT row_number() OVER (ORDER BY video_id, row_id) AS row_no,
  video_id, title, publishedAt, duration, viewCount, likeCount, commentCount,
  hours, minutes, seconds, total_seconds
FROM staged WHERE snapshot_date = (SELECT max(snapshot_date) FROM landing_videos)
QUALIFY row_no <= 10
