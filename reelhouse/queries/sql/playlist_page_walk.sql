SELECT run_id, playlist_id, page_no, page_token, len(video_ids) AS n_items, running_items,
  CASE WHEN next_token IS NULL THEN 'end'
       WHEN list_contains(walked_tokens, next_token) THEN 'loop'
       WHEN page_no = max(page_no) OVER (PARTITION BY run_id, playlist_id) THEN 'broken'
       ELSE 'more' END AS next_state
FROM walk
