WITH uses AS (SELECT video_id, tag, count(*) OVER (PARTITION BY tag) AS n FROM video_tags)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
  count(*) * (SELECT count(DISTINCT video_id) FROM uses) / (a.n * b.n) AS lift
FROM uses a JOIN uses b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n HAVING count(*) >= 2
