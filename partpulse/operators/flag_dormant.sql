-- Week and three-month point and zero counts of every chart, and dormancy.
WITH d AS (
  SELECT crawl_id, part_id, day, searches,
         CAST(MAX(captured_at) OVER (PARTITION BY crawl_id, part_id) AS DATE) AS as_of
  FROM demand),
w AS (
  SELECT *,
    (day IS NOT NULL AND searches IS NOT NULL AND day <= as_of AND day >= as_of - INTERVAL 7 DAY) AS in_w,
    (day IS NOT NULL AND searches IS NOT NULL AND day <= as_of AND day >= as_of - INTERVAL 3 MONTH) AS in_q
  FROM d),
g AS (
  SELECT crawl_id, part_id,
    COUNT(*) FILTER (WHERE in_w) AS week_points, COUNT(*) FILTER (WHERE in_w AND searches = 0) AS week_zeros,
    COUNT(*) FILTER (WHERE in_q) AS quarter_points, COUNT(*) FILTER (WHERE in_q AND searches = 0) AS quarter_zeros
  FROM w GROUP BY 1, 2)
SELECT *, (CASE WHEN quarter_points = 0 THEN 0.0 ELSE quarter_zeros / quarter_points END > 0.9
           AND CASE WHEN week_points = 0 THEN 0.0 ELSE week_zeros / week_points END > 0.71) AS dormant
FROM g
