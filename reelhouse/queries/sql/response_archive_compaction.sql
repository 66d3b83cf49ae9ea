SELECT endpoint, response_id, run_id, subject, page_token, fetched_at, fetched_at::DATE AS fetch_date, status,
  count(*) OVER (PARTITION BY endpoint, run_id, subject, page_token) AS attempts, length(body) AS body_chars
FROM calls QUALIFY deciding
