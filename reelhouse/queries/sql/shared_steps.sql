-- Steps that precede every statement in this folder. DuckDB runs only those that are used.
WITH RECURSIVE

-- Landed rows with their typed values. Times are UTC without a zone.
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(viewCount, '[0-9]{1,12}') THEN viewCount::BIGINT END AS views,
    CASE WHEN regexp_full_match(likeCount, '[0-9]{1,12}') THEN likeCount::BIGINT END AS likes,
    CASE WHEN regexp_full_match(commentCount, '[0-9]{1,12}') THEN commentCount::BIGINT END AS comments,
    CASE WHEN regexp_full_match(publishedAt, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
          AND NOT starts_with(publishedAt, '0000')
         THEN try_strptime(publishedAt, '%Y-%m-%dT%H:%M:%SZ') END AS published_at,
    parts[1] AS hours, parts[2] AS minutes, parts[3] AS seconds,
    3600 * parts[1] + 60 * parts[2] + parts[3] AS total_seconds,
    CASE WHEN starts_with(duration, 'PT') THEN total_seconds END AS length_seconds
  FROM (
    SELECT *, list_transform(
      [regexp_extract(duration, '([0-9]+)H', 1), regexp_extract(duration, '([0-9]+)M', 1),
       regexp_extract(duration, '([0-9]+)S', 1)],
      lambda d: CASE WHEN length(d) <= 12 THEN ('0' || d)::BIGINT END) AS parts
    FROM landing_videos)
),
staged AS (SELECT * FROM typed WHERE starts_with(duration, 'PT')),
current_videos AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY snapshot_date DESC, row_id DESC) = 1
),
video_days AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY video_id, snapshot_date ORDER BY row_id DESC) = 1
),
snapshot_videos AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY handle, snapshot_date, video_id ORDER BY row_id DESC) = 1
),
snapshots AS (
  SELECT handle, snapshot_date,
    lag(snapshot_date) OVER channel AS previous_date, lead(snapshot_date) OVER channel AS next_date
  FROM (SELECT DISTINCT handle, snapshot_date FROM landing_videos)
  WINDOW channel AS (PARTITION BY handle ORDER BY snapshot_date)
),
missing_words AS (
  SELECT ['#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
          '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS words
),

-- Landed files, their records as lists of fields, and the verdict on each file.
file_lines AS (
  SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no,
    list_transform(
      regexp_extract_all(unnest(lines) || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
      lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END, '')
    ) AS fields
  FROM (SELECT file_id, regexp_extract_all(content, '(?:[^"\r\n]|"[^"]*")+') AS lines FROM landing_files)
),
checked_files AS (
  SELECT f.*, n_lines - 1 AS n_records,
    CASE WHEN content IS NULL THEN 'unreadable'
         WHEN regexp_full_match(content, '(\r?\n)*') THEN 'empty'
         WHEN NOT regexp_full_match(content, '(("([^"]|"")*"|[^",\r\n]*)(,|\r?\n))*("([^"]|"")*"|[^",\r\n]*)')
           THEN 'bad_quoting'
         WHEN header IS DISTINCT FROM
           ['video_id', 'title', 'publishedAt', 'duration', 'viewCount', 'likeCount', 'commentCount']
           THEN 'bad_header'
         WHEN NOT seven_each THEN 'bad_field_count'
         ELSE 'ok' END AS verdict
  FROM landing_files f
  LEFT JOIN (
    SELECT file_id, count(*) AS n_lines, arg_min(fields, record_no) AS header, bool_and(len(fields) = 7) AS seven_each
    FROM file_lines GROUP BY file_id) USING (file_id)
),
file_records AS (
  SELECT *, parts[1] AS hours, parts[2] AS minutes, parts[3] AS seconds,
    3600 * parts[1] + 60 * parts[2] + parts[3] AS total_seconds
  FROM (
    SELECT file_id, record_no, handle, snapshot_date, fields,
      fields[1] AS video_id, fields[2] AS title, fields[3] AS publishedAt, fields[4] AS duration,
      fields[5] AS viewCount, fields[6] AS likeCount, fields[7] AS commentCount,
      list_transform(
        [regexp_extract(fields[4], '([0-9]+)H', 1), regexp_extract(fields[4], '([0-9]+)M', 1),
         regexp_extract(fields[4], '([0-9]+)S', 1)],
        lambda d: CASE WHEN length(d) <= 12 THEN ('0' || d)::BIGINT END) AS parts
    FROM checked_files JOIN file_lines USING (file_id)
    WHERE verdict = 'ok' AND record_no > 0)
),
files_in_force AS (
  SELECT handle, snapshot_date, max(file_id) AS file_id FROM checked_files WHERE verdict = 'ok' GROUP BY ALL
),

-- API calls without copies. reply is null unless the call is usable.
calls AS (
  SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at),
    CASE WHEN status < 400 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS reply,
    CASE WHEN status IS NULL THEN 'transport' WHEN status >= 400 THEN 'http'
         WHEN reply IS NULL THEN 'malformed' END AS failure,
    response_id = max(response_id) OVER (PARTITION BY endpoint, run_id, subject, page_token) AS deciding
  FROM (
    SELECT DISTINCT 'channels' AS endpoint, response_id, run_id, handle AS subject,
      NULL::VARCHAR AS page_token, fetched_at, status, elapsed_ms, body FROM channel_responses
    UNION ALL
    SELECT DISTINCT 'playlistItems', response_id, run_id, playlist_id, page_token,
      fetched_at, status, elapsed_ms, body FROM playlist_responses
    UNION ALL
    SELECT DISTINCT 'videos', response_id, run_id, ids, NULL::VARCHAR,
      fetched_at, status, elapsed_ms, body FROM video_responses)
),
addresses AS (
  SELECT endpoint, response_id, run_id,
    'https://api.example/v3/' || CASE endpoint
      WHEN 'channels' THEN 'channels?part=contentDetails&forHandle='
      WHEN 'playlistItems' THEN 'playlistItems?part=contentDetails&maxResults=50&playlistId='
      ELSE 'videos?part=contentDetails%2Csnippet%2Cstatistics&id=' END
    || replace(url_encode(subject) || coalesce('&pageToken=' || url_encode(page_token), ''), '%20', '+') AS url
  FROM calls
),
items AS (
  SELECT endpoint, response_id, run_id, subject, fetched_at, deciding,
    generate_subscripts(entries, 1) - 1 AS item_pos, unnest(entries) AS item
  FROM (SELECT *, json_extract(reply, '$.items[*]') AS entries FROM calls)
),
page_items AS (
  SELECT *, item->>'$.contentDetails.videoId' AS video_id FROM items WHERE endpoint = 'playlistItems'
),
video_items AS (
  SELECT *, item->>'$.id' AS video_id, item->>'$.snippet.title' AS title,
    item->>'$.snippet.publishedAt' AS publishedAt, item->>'$.contentDetails.duration' AS duration,
    item->>'$.statistics.viewCount' AS viewCount, item->>'$.statistics.likeCount' AS likeCount,
    item->>'$.statistics.commentCount' AS commentCount, item->>'$.statistics' AS statistics,
    CASE WHEN regexp_full_match(viewCount, '[0-9]{1,12}') THEN viewCount::BIGINT END AS views,
    video_id IS NOT NULL AND title IS NOT NULL AND publishedAt IS NOT NULL AND duration IS NOT NULL
      AND statistics IS NOT NULL AS complete
  FROM items WHERE endpoint = 'videos'
),
latest_items AS (
  SELECT * FROM video_items WHERE video_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY response_id DESC, item_pos) = 1
),
video_tags AS (
  SELECT DISTINCT video_id, channel_id, views, lower(trim(written, ' ')) AS tag
  FROM (
    SELECT video_id, item->>'$.snippet.channelId' AS channel_id, views,
      unnest(item->>'$.snippet.tags[*]') AS written
    FROM latest_items)
  WHERE trim(written, ' ') <> ''
),
violations AS (
  SELECT endpoint, response_id, 0::BIGINT AS item_pos, 'uploads' AS field, run_id FROM calls
  WHERE endpoint = 'channels' AND reply IS NOT NULL
    AND (reply->>'$.items[0].contentDetails.relatedPlaylists.uploads') IS NULL
  UNION ALL
  SELECT endpoint, response_id, item_pos, 'videoId', run_id FROM page_items WHERE video_id IS NULL
  UNION ALL
  SELECT endpoint, response_id, item_pos, unnest(list_filter([
      CASE WHEN video_id IS NULL THEN 'id' END, CASE WHEN title IS NULL THEN 'title' END,
      CASE WHEN publishedAt IS NULL THEN 'publishedAt' END, CASE WHEN duration IS NULL THEN 'duration' END,
      CASE WHEN statistics IS NULL THEN 'statistics' END], lambda f: f IS NOT NULL)), run_id
  FROM video_items
),

-- An extraction, step by step.
resolved AS (
  SELECT r.run_id, r.handle, r.run_date, c.response_id, c.status, c.reply,
    c.reply->>'$.items[0].contentDetails.relatedPlaylists.uploads' AS playlist_id
  FROM extract_runs r
  LEFT JOIN calls c ON c.endpoint = 'channels' AND c.deciding AND c.run_id = r.run_id AND c.subject = r.handle
),
usable_pages AS (
  SELECT run_id, subject AS playlist_id, page_token, reply->>'$.nextPageToken' AS next_token,
    (reply->>'$.pageInfo.totalResults')::BIGINT AS announced,
    list_transform(json_extract(reply, '$.items[*]'), lambda i: i->>'$.contentDetails.videoId') AS video_ids
  FROM calls WHERE endpoint = 'playlistItems' AND deciding AND reply IS NOT NULL
),
walk AS (
  SELECT *, 0::BIGINT AS page_no, len(video_ids) AS running_items, []::VARCHAR[] AS walked_tokens
  FROM usable_pages WHERE page_token IS NULL
  UNION ALL
  SELECT p.*, w.page_no + 1, w.running_items + len(p.video_ids), list_append(w.walked_tokens, p.page_token)
  FROM walk w
  JOIN usable_pages p ON p.run_id = w.run_id AND p.playlist_id = w.playlist_id AND p.page_token = w.next_token
  WHERE NOT list_contains(w.walked_tokens, p.page_token)
),
listings AS (
  SELECT run_id, playlist_id, max(running_items) AS n_listed, max(announced) FILTER (page_no = 0) AS announced
  FROM walk GROUP BY run_id, playlist_id
  HAVING bool_or(next_token IS NULL) AND bool_and(list_count(video_ids) = len(video_ids))
),
entries AS (
  SELECT run_id, playlist_id, running_items - len(video_ids) + generate_subscripts(video_ids, 1) - 1 AS pos,
    unnest(video_ids) AS video_id
  FROM walk SEMI JOIN listings USING (run_id, playlist_id)
),
batches AS (
  SELECT b.*, c.response_id, c.status,
    c.reply IS NOT NULL AND c.response_id NOT IN (SELECT response_id FROM video_items WHERE NOT complete) AS sound
  FROM (
    SELECT run_id, playlist_id, pos // 50 AS batch_no, string_agg(video_id, ',' ORDER BY pos) AS ids
    FROM entries GROUP BY ALL) b
  LEFT JOIN calls c ON c.endpoint = 'videos' AND c.deciding AND c.run_id = b.run_id AND c.subject = b.ids
),
detailed AS (
  SELECT e.run_id, e.playlist_id, e.pos, v.video_id, v.title, v.publishedAt, v.duration,
    v.viewCount, v.likeCount, v.commentCount
  FROM entries e
  JOIN batches b ON b.run_id = e.run_id AND b.playlist_id = e.playlist_id AND b.batch_no = e.pos // 50
  JOIN video_items v ON v.response_id = b.response_id AND v.video_id = e.video_id
  WHERE b.sound
  QUALIFY row_number() OVER (PARTITION BY e.run_id, e.playlist_id, e.pos ORDER BY v.item_pos) = 1
),
run_outcomes AS (
  SELECT run_id, handle, run_date, playlist_id, n_listed, coalesce(n_detailed, 0) AS n_detailed,
    CASE WHEN playlist_id IS NULL THEN 1 WHEN n_listed IS NULL THEN 2 WHEN NOT sound THEN 3 END AS failed_step
  FROM resolved
  LEFT JOIN listings USING (run_id, playlist_id)
  LEFT JOIN (SELECT run_id, playlist_id, bool_and(sound) AS sound FROM batches GROUP BY ALL) USING (run_id, playlist_id)
  LEFT JOIN (SELECT run_id, playlist_id, count(*) AS n_detailed FROM detailed GROUP BY ALL) USING (run_id, playlist_id)
),
extracted AS (
  SELECT handle, run_date AS snapshot_date, pos, run_id,
    video_id, title, publishedAt, duration, viewCount, likeCount, commentCount
  FROM (
    SELECT * FROM run_outcomes WHERE failed_step IS NULL
    QUALIFY row_number() OVER (PARTITION BY handle, run_date ORDER BY run_id DESC) = 1)
  JOIN detailed USING (run_id, playlist_id)
)
