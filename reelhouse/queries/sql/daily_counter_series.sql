WITH days AS (
  SELECT video_id, unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS day
  FROM video_days GROUP BY video_id),
points AS (
  UNPIVOT (SELECT video_id, snapshot_date, views, likes, comments FROM video_days)
  ON views, likes, comments INTO NAME counter VALUE n),
filled AS (
  SELECT d.video_id, day, d.counter, b.snapshot_date < day AND a.n IS NOT NULL AS estimated,
    CASE WHEN b.snapshot_date = day THEN b.n::DOUBLE
         ELSE b.n + (a.n - b.n) * (day - b.snapshot_date) / (a.snapshot_date - b.snapshot_date) END AS n
  FROM (SELECT *, unnest(['views', 'likes', 'comments']) AS counter FROM days) d
  ASOF LEFT JOIN points b ON b.video_id = d.video_id AND b.counter = d.counter AND day >= b.snapshot_date
  ASOF LEFT JOIN points a ON a.video_id = d.video_id AND a.counter = d.counter AND day < a.snapshot_date)
SELECT f.video_id, day, handle, day = snapshot_date AS observed,
  max(n) FILTER (counter = 'views') AS views, max(n) FILTER (counter = 'likes') AS likes,
  max(n) FILTER (counter = 'comments') AS comments, (count(*) FILTER (estimated))::INT AS n_estimated
FROM filled f ASOF JOIN video_days v ON v.video_id = f.video_id AND day >= v.snapshot_date
GROUP BY ALL
