SELECT handle, snapshot_date, gain,
  sum(gain) OVER (channel RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::BIGINT AS gain_7d,
  coalesce(sum(gain) OVER (channel RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING), 0)::BIGINT
    AS gain_prior_7d,
  CASE WHEN gain_prior_7d > 0 THEN gain_7d / gain_prior_7d END AS growth
FROM (
  SELECT s.handle, s.snapshot_date, coalesce(sum(n.views - o.views), 0)::BIGINT AS gain
  FROM snapshots s
  JOIN snapshot_videos n ON n.handle = s.handle AND n.snapshot_date = s.snapshot_date
  LEFT JOIN snapshot_videos o ON o.handle = s.handle AND o.snapshot_date = s.previous_date AND o.video_id = n.video_id
  GROUP BY s.handle, s.snapshot_date)
WINDOW channel AS (PARTITION BY handle ORDER BY snapshot_date)
