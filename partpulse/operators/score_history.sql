-- Rating of each chart at every month end of 2024 up to its capture date.
WITH RECURSIVE charts AS (
  SELECT crawl_id, part_id, CAST(MAX(captured_at) AS DATE) AS cap FROM demand GROUP BY 1, 2),
months AS (SELECT CAST(last_day(DATE '2024-01-01' + INTERVAL (m) MONTH) AS DATE) AS as_of
           FROM range(12) t(m)),
cm AS (SELECT c.crawl_id, c.part_id, m.as_of FROM charts c JOIN months m ON m.as_of <= c.cap),
w AS (
  SELECT cm.crawl_id, cm.part_id, cm.as_of, d.point_pos, d.day, d.searches,
    (d.day >= cm.as_of - INTERVAL 7 DAY) AS in_w,
    (d.day >= cm.as_of - INTERVAL 3 MONTH) AS in_q,
    (d.day >= cm.as_of - INTERVAL 6 MONTH) AS in_h
  FROM cm JOIN demand d ON d.crawl_id = cm.crawl_id AND d.part_id = cm.part_id
  WHERE d.day IS NOT NULL AND d.searches IS NOT NULL AND d.day <= cm.as_of),
h AS (SELECT crawl_id, part_id, as_of, searches,
             ROW_NUMBER() OVER (PARTITION BY crawl_id, part_id, as_of ORDER BY day, point_pos) AS rn
      FROM w WHERE in_h),
ewm AS (
  SELECT crawl_id, part_id, as_of, rn, CAST(searches AS DOUBLE) AS y FROM h WHERE rn = 1
  UNION ALL
  SELECT h.crawl_id, h.part_id, h.as_of, h.rn, (1 - 2.0 / 31) * ewm.y + (2.0 / 31) * h.searches
  FROM ewm JOIN h ON h.crawl_id = ewm.crawl_id AND h.part_id = ewm.part_id AND h.as_of = ewm.as_of
                 AND h.rn = ewm.rn + 1),
last_y AS (SELECT crawl_id, part_id, as_of, arg_max(y, rn) AS y FROM ewm GROUP BY 1, 2, 3),
g AS (SELECT crawl_id, part_id, as_of,
        COUNT(*) FILTER (WHERE in_w) AS wp, COUNT(*) FILTER (WHERE in_w AND searches = 0) AS wz,
        COUNT(*) FILTER (WHERE in_q) AS qp, COUNT(*) FILTER (WHERE in_q AND searches = 0) AS qz,
        COUNT(*) FILTER (WHERE in_h) AS hp
      FROM w GROUP BY 1, 2, 3),
s AS (SELECT cm.crawl_id, cm.part_id, cm.as_of,
             COALESCE(CASE WHEN g.wp = 0 THEN 0.0 ELSE g.wz / g.wp END, 0.0) AS ws,
             COALESCE(CASE WHEN g.qp = 0 THEN 0.0 ELSE g.qz / g.qp END, 0.0) AS qs,
             COALESCE(g.hp, 0) AS hp, last_y.y
      FROM cm LEFT JOIN g USING (crawl_id, part_id, as_of) LEFT JOIN last_y USING (crawl_id, part_id, as_of))
SELECT crawl_id, part_id, as_of, (qs > 0.9 AND ws > 0.71) AS dormant,
       CASE WHEN qs > 0.9 AND ws > 0.71 THEN 0.0 WHEN hp = 0 THEN NULL ELSE y END AS rating
FROM s
