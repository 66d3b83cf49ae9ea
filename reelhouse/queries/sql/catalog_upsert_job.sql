SELECT video_id, handle, title, publishedAt, duration, h.views, h.likes, h.comments, first_seen, last_seen
FROM current_videos JOIN (
  SELECT video_id,
    last(views ORDER BY snapshot_date, row_id) FILTER (views IS NOT NULL) AS views,
    last(likes ORDER BY snapshot_date, row_id) FILTER (likes IS NOT NULL) AS likes,
    last(comments ORDER BY snapshot_date, row_id) FILTER (comments IS NOT NULL) AS comments,
    min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
  FROM typed GROUP BY video_id) h USING (video_id)
