WITH listing_faults AS (
  SELECT run_id, playlist_id,
    CASE WHEN bool_or(list_count(video_ids) < len(video_ids)) THEN 'missing_video_id'
         WHEN bool_or(list_contains(walked_tokens, next_token)) THEN 'token_loop' END AS listing_fault
  FROM walk GROUP BY run_id, playlist_id
), first_violations AS (
  SELECT response_id,
    first(field ORDER BY item_pos, list_position(['id', 'title', 'publishedAt', 'duration', 'statistics'], field)) AS field
  FROM violations WHERE endpoint = 'videos' GROUP BY response_id
), batch_faults AS (
  SELECT b.run_id, playlist_id,
    first(CASE WHEN b.response_id IS NULL THEN 'no_reply' ELSE coalesce(failure, 'missing_' || field) END
          ORDER BY batch_no) AS batch_fault
  FROM batches b
  LEFT JOIN calls c ON c.endpoint = 'videos' AND c.response_id = b.response_id
  LEFT JOIN first_violations v ON v.response_id = b.response_id
  WHERE NOT sound GROUP BY b.run_id, playlist_id
)
SELECT run_id, handle, run_date, ['resolve', 'list', 'details'][failed_step] AS failed_task,
  CASE WHEN response_id IS NULL THEN 'no_reply'
       WHEN status IS NULL OR status >= 400 THEN 'call_failed'
       WHEN reply IS NULL THEN 'malformed'
       WHEN len(json_extract(reply, '$.items[*]')) = 0 THEN 'not_found'
       WHEN failed_step = 1 THEN 'no_uploads'
       WHEN failed_step = 2 THEN coalesce(listing_fault, 'page_unavailable')
       ELSE batch_fault END AS cause
FROM run_outcomes
JOIN (SELECT run_id, response_id, status, reply FROM resolved) USING (run_id)
LEFT JOIN listing_faults USING (run_id, playlist_id)
LEFT JOIN batch_faults USING (run_id, playlist_id)
WHERE failed_step IS NOT NULL
