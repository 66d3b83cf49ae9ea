SELECT response_id, video_id, run_id, snapshot_date AS last_seen, handle AS last_handle, title AS last_title
FROM (
  SELECT DISTINCT response_id, run_id, unnest(string_split(subject, ',')) AS video_id
  FROM calls WHERE endpoint = 'videos' AND deciding AND reply IS NOT NULL)
ANTI JOIN video_items USING (response_id, video_id)
LEFT JOIN current_videos USING (video_id)
WHERE video_id <> ''
