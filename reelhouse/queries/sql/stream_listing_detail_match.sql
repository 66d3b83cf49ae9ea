SELECT p.response_id AS page_response_id, p.item_pos, p.run_id, p.video_id, p.fetched_at AS listed_at,
  min(v.fetched_at) AS detailed_at, min(v.fetched_at) IS NOT NULL AS matched
FROM page_items p
LEFT JOIN video_items v ON v.run_id = p.run_id AND v.video_id = p.video_id
  AND v.fetched_at BETWEEN p.fetched_at AND p.fetched_at + INTERVAL 30 MINUTE
WHERE p.video_id IS NOT NULL
GROUP BY p.response_id, p.item_pos, p.run_id, p.video_id, p.fetched_at
