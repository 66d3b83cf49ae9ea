SELECT run_id, handle,
  CASE WHEN response_id IS NULL THEN 'no_reply'
       WHEN status IS NULL OR status >= 400 THEN 'call_failed'
       WHEN reply IS NULL THEN 'malformed'
       WHEN len(json_extract(reply, '$.items[*]')) = 0 THEN 'not_found'
       WHEN playlist_id IS NULL THEN 'no_uploads'
       ELSE 'ok' END AS outcome,
  CASE WHEN outcome = 'ok' THEN reply->>'$.items[0].id' END AS channel_id, playlist_id
FROM resolved
