SELECT video_id, milestone, snapshot_date AS reached_on, views
FROM (
  SELECT *, unnest([1000, 10000, 100000, 1000000, 10000000, 100000000, 1000000000])::BIGINT AS milestone
  FROM (
    SELECT video_id, snapshot_date, max(views) AS views, min(snapshot_date) OVER (PARTITION BY video_id) AS first_seen
    FROM typed WHERE views IS NOT NULL GROUP BY video_id, snapshot_date))
WHERE views >= milestone
QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY video_id, milestone) AND snapshot_date > first_seen
