SELECT file_id, record_no, handle, snapshot_date,
  video_id, title, publishedAt, duration, total_seconds AS duration_total_seconds,
  viewCount, likeCount, commentCount
FROM file_records SEMI JOIN files_in_force USING (file_id)
WHERE starts_with(duration, 'PT')
