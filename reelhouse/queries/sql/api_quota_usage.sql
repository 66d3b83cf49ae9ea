SELECT fetched_at::DATE AS day, handle,
  count(*) FILTER (endpoint = 'channels') AS channel_calls,
  count(*) FILTER (endpoint = 'playlistItems') AS playlist_calls,
  count(*) FILTER (endpoint = 'videos') AS video_calls,
  count(*) FILTER (status IS NULL OR status >= 400) AS failed_calls,
  count(*) FILTER (attempt > 1) AS retry_calls,
  coalesce(sum(elapsed_ms), 0)::BIGINT AS elapsed_ms,
  count(*) / sum(count(*)) OVER (PARTITION BY fetched_at::DATE) AS day_share
FROM (
  SELECT *, row_number() OVER (PARTITION BY endpoint, run_id, subject, page_token ORDER BY response_id) AS attempt
  FROM calls)
LEFT JOIN extract_runs USING (run_id)
GROUP BY fetched_at::DATE, handle
