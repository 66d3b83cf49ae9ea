SELECT f.handle, f.snapshot_date, f.file_id, count(record_no) AS n_rows, count(DISTINCT video_id) AS n_videos,
  max(CASE WHEN regexp_full_match(viewCount, '[0-9]{1,12}') THEN viewCount::BIGINT END) AS max_views
FROM files_in_force f LEFT JOIN file_records USING (file_id)
GROUP BY ALL
UNION ALL
SELECT handle, snapshot_date, NULL, count(*), count(DISTINCT nullif(video_id, '')), max(views)
FROM typed ANTI JOIN files_in_force USING (handle, snapshot_date)
GROUP BY handle, snapshot_date
