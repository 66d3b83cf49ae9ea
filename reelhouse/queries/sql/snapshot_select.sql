SELECT * FROM landing_videos WHERE snapshot_date = (SELECT max(snapshot_date) FROM landing_videos)
