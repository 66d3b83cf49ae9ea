SELECT v.handle, video_id, min(s.snapshot_date) AS missing_from, max(s.snapshot_date) AS missing_to,
  count(*) AS n_snapshots, last_seen, returned_on
FROM (
  SELECT handle, video_id, snapshot_date AS last_seen,
    lead(snapshot_date) OVER (PARTITION BY handle, video_id ORDER BY snapshot_date) AS returned_on
  FROM snapshot_videos) v
JOIN snapshots s ON s.handle = v.handle AND s.snapshot_date > last_seen
  AND s.snapshot_date < coalesce(returned_on, DATE 'infinity')
GROUP BY v.handle, video_id, last_seen, returned_on
