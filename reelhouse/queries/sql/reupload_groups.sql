SELECT video_id, handle, first_value(video_id) OVER by_age AS original_id,
  count(*) OVER (PARTITION BY plain_title, length_seconds) AS group_size,
  handle = first_value(handle) OVER by_age AS same_channel
FROM (SELECT *, trim(regexp_replace(lower(title), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS plain_title FROM current_videos)
WHERE plain_title <> '' AND length_seconds > 0
WINDOW by_age AS (PARTITION BY plain_title, length_seconds ORDER BY published_at NULLS LAST, video_id)
QUALIFY group_size > 1
