SELECT run_id, playlist_id, batch_no, ids, response_id, status FROM batches
