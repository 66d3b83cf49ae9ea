SELECT video_id, title, publishedAt, duration, viewCount, likeCount, commentCount,
  hours, minutes, seconds, total_seconds
FROM file_records
WHERE starts_with(duration, 'PT') AND file_id IN (
  SELECT max(file_id) FROM landing_files
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM landing_files) GROUP BY handle)
