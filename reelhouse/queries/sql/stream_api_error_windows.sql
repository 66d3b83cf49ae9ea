SELECT endpoint, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_calls,
  count(*) FILTER (status IS NULL OR status >= 400) AS n_failed,
  count(*) FILTER (status IN (403, 429)) AS n_throttled, max(elapsed_ms) AS max_elapsed_ms,
  n_failed / n_calls AS failure_rate, n_calls >= 5 AND 5 * n_failed >= n_calls AS alert
FROM (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
  FROM calls)
GROUP BY endpoint, window_start
