SELECT handle, row_number() OVER (PARTITION BY handle ORDER BY views DESC, video_id) AS place,
  snapshot_date, video_id, title, views, views / nullif(sum(views) OVER (PARTITION BY handle), 0) AS view_share
FROM snapshot_videos JOIN snapshots USING (handle, snapshot_date)
WHERE next_date IS NULL AND views IS NOT NULL
QUALIFY place <= 10
