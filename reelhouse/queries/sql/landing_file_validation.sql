SELECT file_id, handle, snapshot_date, verdict, CASE WHEN verdict = 'ok' THEN n_records END AS n_records,
  file_id < max(file_id) OVER (PARTITION BY handle, snapshot_date) AS replaced
FROM checked_files
