SELECT snapshot_date, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
  count(*) FILTER (cell = '') AS n_empty,
  count(*) FILTER (cell IN (SELECT unnest(words) FROM missing_words)) AS n_na_word,
  count(DISTINCT cell) AS n_distinct, max(length(cell)) AS max_chars
FROM landing_videos UNPIVOT INCLUDE NULLS (
  cell FOR column_name IN (video_id, title, publishedAt, duration, viewCount, likeCount, commentCount))
GROUP BY snapshot_date, column_name
