SELECT run_id, endpoint, field, count(*) AS n_missing FROM violations GROUP BY ALL
