SELECT url, endpoint, count(DISTINCT run_id) AS n_runs, count(*) AS n_calls FROM addresses GROUP BY ALL
