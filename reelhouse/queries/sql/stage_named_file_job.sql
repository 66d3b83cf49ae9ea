WITH headers AS (
  SELECT file_id, header, list_transform(names, lambda n: list_position(header, n)) AS places
  FROM (
    SELECT file_id, arg_min(fields, record_no) AS header,
      ['video_id', 'title', 'publishedAt', 'duration', 'viewCount', 'likeCount', 'commentCount'] AS names
    FROM file_lines JOIN checked_files USING (file_id)
    WHERE verdict NOT IN ('unreadable', 'empty', 'bad_quoting')
    GROUP BY file_id HAVING min(len(fields)) = max(len(fields)))
  WHERE list_sort(list_filter(header, lambda n: list_contains(names, n))) = list_sort(names)
),
picked AS (
  SELECT file_id, record_no,
    list_transform(places, lambda p: CASE WHEN NOT list_contains(words, fields[p]) THEN fields[p] END) AS kept
  FROM (SELECT *, (SELECT words FROM missing_words) AS words FROM headers) JOIN file_lines USING (file_id)
  WHERE record_no > 0
)
SELECT file_id, record_no, kept[1] AS video_id, kept[2] AS title, kept[3] AS publishedAt, kept[4] AS duration,
  3600 * parts[1] + 60 * parts[2] + parts[3] AS duration_total_seconds,
  kept[5] AS viewCount, kept[6] AS likeCount, kept[7] AS commentCount
FROM (
  SELECT *, list_transform(
    [regexp_extract(kept[4], '([0-9]+)H', 1), regexp_extract(kept[4], '([0-9]+)M', 1),
     regexp_extract(kept[4], '([0-9]+)S', 1)],
    lambda d: CASE WHEN length(d) <= 12 THEN ('0' || d)::BIGINT END) AS parts
  FROM picked)
WHERE starts_with(kept[4], 'PT')
