WITH newer AS (
  SELECT handle, snapshot_date, previous_date, video_id, title AS new_title, duration AS new_duration, true AS in_new
  FROM snapshot_videos JOIN snapshots USING (handle, snapshot_date) WHERE previous_date IS NOT NULL
), older AS (
  SELECT handle, next_date AS snapshot_date, snapshot_date AS previous_date, video_id,
    title AS old_title, duration AS old_duration, true AS in_old
  FROM snapshot_videos JOIN snapshots USING (handle, snapshot_date) WHERE next_date IS NOT NULL
)
SELECT handle, snapshot_date, video_id, previous_date,
  CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'changed' END AS change,
  old_title, new_title, old_duration, new_duration
FROM newer FULL JOIN older USING (handle, snapshot_date, previous_date, video_id)
WHERE change <> 'changed' OR old_title IS DISTINCT FROM new_title OR old_duration IS DISTINCT FROM new_duration
