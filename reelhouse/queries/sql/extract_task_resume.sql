SELECT run_id, task, handle,
  CASE WHEN step = failed_step THEN 'failed' WHEN step > failed_step THEN 'upstream_failed'
       ELSE 'success' END AS state,
  CASE WHEN state = 'success' THEN [1, n_listed, n_detailed, n_detailed][step] END::BIGINT AS n_out
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step, unnest(['resolve', 'list', 'details', 'land']) AS task FROM run_outcomes)
