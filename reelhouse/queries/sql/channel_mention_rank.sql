WITH RECURSIVE tracked AS (
  SELECT run_id, lower(regexp_replace(handle, '^@', '')) AS handle FROM extract_runs
), edges AS (
  SELECT *, count(*) OVER (PARTITION BY source) AS out_degree
  FROM (
    SELECT DISTINCT handle AS source, lower(rtrim(mention, '.')) AS target
    FROM (
      SELECT run_id, unnest(regexp_extract_all(
        item->>'$.snippet.description', '(?:^|[ \t\n\v\f\r])@([\p{L}0-9_.-]+)', 1)) AS mention
      FROM latest_items)
    JOIN tracked USING (run_id))
  WHERE target <> '' AND target <> source
), nodes AS (
  SELECT *, count(*) OVER () AS n FROM (SELECT source AS handle FROM edges UNION SELECT target FROM edges)
), scores AS (
  SELECT 0 AS step, handle, 1 / n AS score FROM nodes
  UNION ALL
  -- A handle passes its score along its edges, and what has nowhere to go is spread over all.
  SELECT step + 1, handle, (0.15 + 0.85 * (1 - sum(inflow) OVER ())) / n + 0.85 * inflow
  FROM (
    SELECT step, handle, sum(amount) AS inflow
    FROM (
      SELECT step, unnest([handle, target]) AS handle,
        unnest([0, score / out_degree]) AS amount
      FROM scores LEFT JOIN edges ON source = handle WHERE step < 20)
    GROUP BY step, handle)
  JOIN nodes USING (handle)
)
SELECT handle, score, (SELECT count(*) FROM edges WHERE target = handle) AS in_degree,
  handle IN (SELECT t.handle FROM tracked t) AS tracked
FROM scores WHERE step = 20
