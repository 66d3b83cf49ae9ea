SELECT act, video_id, release_no, n_rows, sum_seconds, act = 2 AS unfinished
FROM (
  SELECT nullif(video_id, '') AS video_id, CASE WHEN snapshot_date = latest THEN 2 ELSE 1 END AS release_no,
    count(*) AS n_rows, sum(total_seconds)::BIGINT AS sum_seconds
  FROM (SELECT *, (SELECT max(snapshot_date) FROM landing_videos) AS latest FROM staged) GROUP BY ALL)
JOIN (VALUES (1, 1), (2, 1), (3, 2), (4, 1)) acts(act, release_no) USING (release_no)
