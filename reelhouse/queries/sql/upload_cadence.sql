WITH uploads AS (
  SELECT handle, published_at,
    date_diff('second', lag(published_at) OVER (PARTITION BY handle ORDER BY published_at), published_at) AS gap
  FROM current_videos WHERE published_at IS NOT NULL
), streaks AS (
  SELECT handle, count(*) AS n_weeks
  FROM (
    SELECT handle, monday - 7 * (row_number() OVER (PARTITION BY handle ORDER BY monday))::INT AS streak
    FROM (SELECT DISTINCT handle, date_trunc('week', published_at)::DATE AS monday FROM uploads))
  GROUP BY handle, streak
)
SELECT * FROM (
  SELECT handle, count(*) AS n_uploads, min(published_at) AS first_upload, max(published_at) AS last_upload,
    median(gap)::DOUBLE AS median_gap_seconds, max(gap) AS max_gap_seconds
  FROM uploads GROUP BY handle)
JOIN (SELECT handle, max(n_weeks) AS longest_week_streak FROM streaks GROUP BY handle) USING (handle)
