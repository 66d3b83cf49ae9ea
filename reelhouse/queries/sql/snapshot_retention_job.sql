SELECT * FROM landing_videos
QUALIFY snapshot_date >= max(snapshot_date) OVER () - 9
  OR snapshot_date = max(snapshot_date) OVER (PARTITION BY handle, date_trunc('week', snapshot_date))
