SELECT *, row_number() OVER queue AS place,
  ((sum(calls) OVER queue - calls) // 200 + 1)::BIGINT AS first_day,
  ((sum(calls) OVER queue - 1) // 200 + 1)::BIGINT AS last_day
FROM (
  SELECT handle, snapshot_date AS last_date, count(*) AS n_videos, 1 + 2 * ((count(*) + 49) // 50) AS calls
  FROM snapshot_videos GROUP BY handle, snapshot_date
  QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY handle))
WINDOW queue AS (ORDER BY last_date, handle)
