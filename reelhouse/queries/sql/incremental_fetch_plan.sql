SELECT *, (row_number() OVER (PARTITION BY playlist_id ORDER BY video_id) - 1) // 50 AS batch_no
FROM (
  SELECT playlist_id, video_id,
    CASE WHEN snapshot_date IS NULL THEN 'new' WHEN duration = 'P0D' THEN 'live'
         WHEN (SELECT max(snapshot_date) FROM landing_videos) - snapshot_date > 2 THEN 'stale' END AS reason,
    snapshot_date AS last_seen
  FROM (SELECT DISTINCT subject AS playlist_id, video_id FROM page_items WHERE video_id IS NOT NULL)
  LEFT JOIN current_videos USING (video_id))
WHERE reason IS NOT NULL
