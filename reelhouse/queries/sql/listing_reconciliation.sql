SELECT l.run_id, l.playlist_id, announced, n_listed,
  count(DISTINCT e.video_id) AS n_distinct, count(DISTINCT v.video_id) AS n_detailed,
  coalesce(announced = n_distinct AND n_distinct = n_detailed, false) AS complete
FROM listings l
LEFT JOIN entries e ON e.run_id = l.run_id AND e.playlist_id = l.playlist_id
LEFT JOIN (SELECT DISTINCT run_id, video_id FROM video_items) v ON v.run_id = e.run_id AND v.video_id = e.video_id
GROUP BY l.run_id, l.playlist_id, announced, n_listed
