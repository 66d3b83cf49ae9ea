WITH keys AS (
  SELECT response_id, item_pos, fetched_at::DATE AS day, item, unnest(json_keys(item)) AS name FROM video_items
), paths AS (
  SELECT response_id, item_pos, day, name AS path FROM keys
  UNION
  SELECT response_id, item_pos, day, name || '.' || unnest(json_keys(item, '/' || name)) FROM keys
), days AS (
  SELECT fetched_at::DATE AS day, count(*) AS day_items FROM video_items GROUP BY ALL
)
SELECT day, path, n_items, n_items / day_items AS share, min(day) OVER (PARTITION BY path) AS first_day,
  day = first_day AND day > (SELECT min(day) FROM days) AS is_new
FROM (SELECT day, path, count(*) AS n_items FROM paths GROUP BY ALL) JOIN days USING (day)
