SELECT run_id, handle, response_id, status,
  CASE WHEN json_type(reply, '$.items') = 'ARRAY' THEN json_array_length(reply, '$.items')::BIGINT END AS n_items
FROM resolved
