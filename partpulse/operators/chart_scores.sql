-- Rating of every demand chart with its latest capture time (EWMA by recursion).
WITH RECURSIVE d AS (
  SELECT crawl_id, part_id, point_pos, day, searches,
         CAST(MAX(captured_at) OVER (PARTITION BY crawl_id, part_id) AS DATE) AS as_of,
         MAX(captured_at) OVER (PARTITION BY crawl_id, part_id) AS captured_max
  FROM demand),
w AS (
  SELECT *,
    (day IS NOT NULL AND searches IS NOT NULL AND day <= as_of) AS ok,
    (day IS NOT NULL AND searches IS NOT NULL AND day <= as_of AND day >= as_of - INTERVAL 7 DAY) AS in_w,
    (day IS NOT NULL AND searches IS NOT NULL AND day <= as_of AND day >= as_of - INTERVAL 3 MONTH) AS in_q,
    (day IS NOT NULL AND searches IS NOT NULL AND day <= as_of AND day >= as_of - INTERVAL 6 MONTH) AS in_h
  FROM d),
h AS (
  SELECT crawl_id, part_id, searches,
         ROW_NUMBER() OVER (PARTITION BY crawl_id, part_id ORDER BY day, point_pos) AS rn
  FROM w WHERE in_h),
ewm AS (
  SELECT crawl_id, part_id, rn, CAST(searches AS DOUBLE) AS y FROM h WHERE rn = 1
  UNION ALL
  SELECT h.crawl_id, h.part_id, h.rn, (1 - 2.0 / 31) * ewm.y + (2.0 / 31) * h.searches
  FROM ewm JOIN h ON h.crawl_id = ewm.crawl_id AND h.part_id = ewm.part_id AND h.rn = ewm.rn + 1),
last_y AS (
  SELECT crawl_id, part_id, arg_max(y, rn) AS y FROM ewm GROUP BY 1, 2),
g AS (
  SELECT crawl_id, part_id, MAX(as_of) AS as_of, MAX(captured_max) AS captured_max,
    COUNT(*) FILTER (WHERE in_w) AS wp, COUNT(*) FILTER (WHERE in_w AND searches = 0) AS wz,
    COUNT(*) FILTER (WHERE in_q) AS qp, COUNT(*) FILTER (WHERE in_q AND searches = 0) AS qz,
    COUNT(*) FILTER (WHERE in_h) AS hp
  FROM w GROUP BY 1, 2),
s AS (
  SELECT g.*, CASE WHEN wp = 0 THEN 0.0 ELSE wz / wp END AS week_zero_share,
         CASE WHEN qp = 0 THEN 0.0 ELSE qz / qp END AS quarter_zero_share, last_y.y
  FROM g LEFT JOIN last_y USING (crawl_id, part_id))
SELECT crawl_id, part_id, as_of, captured_max, week_zero_share, quarter_zero_share,
       (quarter_zero_share > 0.9 AND week_zero_share > 0.71) AS dormant,
       CASE WHEN quarter_zero_share > 0.9 AND week_zero_share > 0.71 THEN 0.0
            WHEN hp = 0 THEN NULL ELSE y END AS rating
FROM s
