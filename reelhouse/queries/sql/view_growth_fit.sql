SELECT video_id, count(*) AS n_points, regr_slope(ln(views), ln(age)) AS slope,
  regr_intercept(ln(views), ln(age)) AS intercept, power(corr(ln(views), ln(age)), 2) AS r2,
  exp(intercept + slope * ln(90)) AS views_day90
FROM (SELECT *, snapshot_date - published_at::DATE AS age FROM video_days)
WHERE views > 0 AND age BETWEEN 1 AND 60
GROUP BY video_id
HAVING count(*) >= 5 AND count(DISTINCT age) > 1 AND count(DISTINCT views) > 1
