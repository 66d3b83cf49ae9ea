SELECT endpoint, response_id, run_id, fetched_at, status, failure,
  CASE WHEN failure = 'http' AND json_valid(body) THEN body->>'$.error.errors[0].reason' END AS reason,
  bool_or(deciding AND failure IS NULL) OVER (PARTITION BY endpoint, run_id, subject, page_token) AS recovered
FROM calls QUALIFY failure IS NOT NULL
