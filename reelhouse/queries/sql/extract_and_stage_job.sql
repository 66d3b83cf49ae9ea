SELECT handle, snapshot_date,
  nullif(video_id, '') AS video_id, nullif(title, '') AS title,
  nullif(publishedAt, '') AS publishedAt, nullif(duration, '') AS duration,
  total_seconds AS duration_total_seconds,
  nullif(viewCount, '') AS viewCount, nullif(likeCount, '') AS likeCount,
  nullif(commentCount, '') AS commentCount
FROM (
  SELECT *, list_transform(
      [regexp_extract(duration, '([0-9]+)H', 1), regexp_extract(duration, '([0-9]+)M', 1),
       regexp_extract(duration, '([0-9]+)S', 1)],
      lambda d: CASE WHEN length(d) <= 12 THEN ('0' || d)::BIGINT END) AS parts,
    3600 * parts[1] + 60 * parts[2] + parts[3] AS total_seconds
  FROM extracted WHERE starts_with(duration, 'PT'))
