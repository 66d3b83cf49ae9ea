SELECT handle, snapshot_date, pos // 50 AS batch_no, count(*) AS n_ids,
  string_agg(video_id, ',' ORDER BY pos) AS ids
FROM (SELECT *, row_number() OVER (PARTITION BY handle, snapshot_date ORDER BY row_id) - 1 AS pos FROM landing_videos)
GROUP BY ALL
