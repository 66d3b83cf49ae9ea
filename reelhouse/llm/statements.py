"""DuckDB SQL equivalents of selected queries, run against a ``documents`` view."""

# Computes the base counts of ``queries.repetition_verdicts`` and its ``kept`` flag under the default rules.
REPETITION_VERDICTS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
word_rows AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
  SELECT doc_id, place, unnest([5, 6, 7, 8, 9, 10]) AS n,
    list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
  FROM word_rows),
recurring AS (
  SELECT doc_id, place, n FROM windows WHERE len(ahead) >= n
  QUALIFY count(*) OVER (PARTITION BY doc_id, array_to_string(ahead[1:n], ' ')) > 1),
coverage AS (
  SELECT doc_id, n, count(*) AS n_covered, sum(length(word)) AS chars
  FROM (SELECT DISTINCT doc_id, n, unnest(range(place, place + n)) AS place FROM recurring)
  JOIN word_rows USING (doc_id, place) GROUP BY ALL),
lines AS (
  SELECT doc_id, sum(n) AS n_lines, sum(n - 1) AS n_dup, sum((n - 1) * chars) AS dup_chars
  FROM (
    SELECT doc_id, line, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars, count(*) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts) GROUP BY ALL)
  WHERE chars > 0 GROUP BY doc_id),
counts AS (
  SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup, 0)::BIGINT AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
  FROM texts LEFT JOIN lines USING (doc_id) LEFT JOIN (SELECT * FROM coverage WHERE n = 5) USING (doc_id))
SELECT counts.*, NOT base_failed AND n_dup / n_lines <= 0.3 AND dup_chars / word_chars <= 0.2 AND NOT EXISTS (
    SELECT 1 FROM coverage c WHERE c.doc_id = counts.doc_id AND 100 * chars > (20 - n) * word_chars) AS kept
FROM counts LEFT JOIN lines USING (doc_id)
"""

# Equivalent to ``queries.infilling_examples``.
INFILLING_EXAMPLES_SQL = r"""
WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS whole,
    regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens, len(tokens) AS n,
    list_transform([1, 9, 17, 25], lambda i: ('0x' || substr(sha256('42:' || doc_id), i, 8))::BIGINT) AS h,
    least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high
  FROM documents),
parts AS (
  SELECT doc_id, whole, n,
    CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
         WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form,
    coalesce(array_to_string(tokens[1:low], ''), '') AS prefix,
    coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
    coalesce(array_to_string(tokens[high + 1:n], ''), '') AS suffix
  FROM drawn)
SELECT doc_id, n, form,
  CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
  CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
  sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                   WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                   ELSE whole END) AS output_sha256,
  sha256(whole) AS restored_sha256
FROM parts
"""
