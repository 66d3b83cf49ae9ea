SELECT run_id, playlist_id, page_no, running_items, announced FROM walk
