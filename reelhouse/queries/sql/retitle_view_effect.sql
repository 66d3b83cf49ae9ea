SELECT c.video_id, changed_on, old_title, new_title,
  b1.views - b4.views AS gain_before, a3.views - c.views AS gain_after,
  CASE WHEN gain_before > 0 THEN gain_after / gain_before END AS lift
FROM (
  SELECT video_id, snapshot_date AS changed_on, title AS new_title, views,
    lag(title) OVER (PARTITION BY video_id ORDER BY snapshot_date) AS old_title
  FROM video_days QUALIFY old_title <> new_title) c
LEFT JOIN video_days b1 ON b1.video_id = c.video_id AND b1.snapshot_date = changed_on - 1
LEFT JOIN video_days b4 ON b4.video_id = c.video_id AND b4.snapshot_date = changed_on - 4
LEFT JOIN video_days a3 ON a3.video_id = c.video_id AND a3.snapshot_date = changed_on + 3
