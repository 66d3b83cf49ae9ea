SELECT row_id, handle, snapshot_date, video_id, published_at, length_seconds, views, likes, comments,
  concat_ws(',',
    CASE WHEN published_at IS NULL THEN 'publishedAt' END,
    CASE WHEN length_seconds IS NULL THEN 'duration' END,
    CASE WHEN views IS NULL AND viewCount IS NOT NULL THEN 'viewCount' END,
    CASE WHEN likes IS NULL AND likeCount IS NOT NULL THEN 'likeCount' END,
    CASE WHEN comments IS NULL AND commentCount IS NOT NULL THEN 'commentCount' END) AS problems,
  problems <> '' AS quarantined
FROM typed
