SELECT duration, n_rows, n_videos, staged_seconds,
  CASE WHEN regexp_full_match(duration, 'P(\d{1,12}D)?(T(\d{1,12}H)?(\d{1,12}M)?(\d{1,12}S)?)?')
        AND regexp_matches(duration, '[DHMS]$')
       THEN 86400 * ('0' || regexp_extract(duration, '(\d+)D', 1))::BIGINT + total_seconds END AS strict_seconds,
  CASE WHEN starts_with(duration, 'PT') THEN if(strict_seconds IS NULL, 'kept_invalid', 'ok')
       ELSE if(strict_seconds IS NULL, 'dropped_invalid', 'dropped_valid') END AS verdict
FROM (
  SELECT duration, length_seconds AS staged_seconds, total_seconds,
    count(*) AS n_rows, count(DISTINCT video_id) AS n_videos
  FROM typed GROUP BY ALL)
