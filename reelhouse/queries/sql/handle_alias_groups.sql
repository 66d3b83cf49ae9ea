WITH RECURSIVE links AS (
  SELECT DISTINCT lower(regexp_replace(subject, '^@', '')) AS handle, reply->>'$.items[0].id' AS channel_id
  FROM calls WHERE endpoint = 'channels' AND channel_id IS NOT NULL
), reach AS (
  SELECT handle, handle AS other FROM links
  UNION
  SELECT r.handle, b.handle FROM reach r JOIN links a ON a.handle = r.other JOIN links b USING (channel_id)
)
SELECT r.handle, min(other) AS group_handle, count(DISTINCT other) AS n_handles,
  count(DISTINCT channel_id) AS n_channels
FROM reach r JOIN links l ON l.handle = r.other GROUP BY r.handle
