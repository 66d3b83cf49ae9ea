SELECT *, CASE WHEN is_current THEN (
    SELECT count(*) FROM file_records r WHERE r.file_id = s.file_id AND starts_with(duration, 'PT')) END AS n_staged
FROM (
  SELECT *, snapshot_date IS NOT DISTINCT FROM
    max(snapshot_date) FILTER (state <> 'cleared') OVER (PARTITION BY handle) AS is_current
  FROM (
    SELECT handle, snapshot_date, file_id, strlen(content) AS n_bytes, n_records,
      CASE WHEN snapshot_date = (SELECT max(snapshot_date) FROM landing_files) THEN 'cleared'
           WHEN n_records = 0 THEN 'empty' ELSE 'landed' END AS state
    FROM checked_files SEMI JOIN files_in_force USING (file_id))) s
