SELECT row_id, kept[1] AS video_id, kept[2] AS title, kept[3] AS publishedAt, kept[4] AS duration,
  kept[5] AS viewCount, kept[6] AS likeCount, kept[7] AS commentCount
FROM (
  SELECT row_id, list_transform(
    [video_id, title, publishedAt, duration, viewCount, likeCount, commentCount],
    lambda f: CASE WHEN f <> '' AND NOT list_contains(words, f) THEN f END) AS kept
  FROM (SELECT *, (SELECT words FROM missing_words) AS words FROM landing_videos))
