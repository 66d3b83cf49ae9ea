SELECT endpoint, run_id, subject, page_token, response_id, status
FROM calls WHERE deciding AND (status IS NULL OR status >= 400)
