SELECT run_id, playlist_id, page_no, page_token, coalesce(list_aggregate(video_ids, 'string_agg', ','), '') AS ids
FROM walk
