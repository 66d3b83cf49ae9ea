SELECT kept[1] AS video_id, kept[2] AS title, kept[3] AS publishedAt, kept[4] AS duration,
  total_seconds AS duration_total_seconds, kept[5] AS viewCount, kept[6] AS likeCount, kept[7] AS commentCount
FROM (
  SELECT total_seconds, list_transform(fields, lambda f: CASE WHEN NOT list_contains(words, f) THEN f END) AS kept
  FROM (SELECT *, (SELECT words FROM missing_words) AS words FROM file_records)
  WHERE file_id IN (
    SELECT file_id FROM landing_files
    QUALIFY row_number() OVER (PARTITION BY handle ORDER BY snapshot_date DESC, file_id DESC) = 1))
WHERE starts_with(kept[4], 'PT')
