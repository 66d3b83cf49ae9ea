SELECT response_id, subject AS handle, reply->>'$.items[0].contentDetails.relatedPlaylists.uploads' AS playlist_id
FROM calls WHERE endpoint = 'channels' AND reply IS NOT NULL
