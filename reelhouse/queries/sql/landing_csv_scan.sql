SELECT file_id, record_no, handle, snapshot_date,
  video_id, title, publishedAt, duration, viewCount, likeCount, commentCount
FROM file_records
