-- Rating of the newest chart page per run and part (EWMA by recursion).
WITH RECURSIVE pages AS (
  SELECT DISTINCT ON (snap_id) snap_id, crawl_id, subject AS part_id, seq, captured_at
  FROM snapshots WHERE kind = 'chart'),
newest AS (SELECT crawl_id, part_id, arg_max(snap_id, (seq, snap_id)) AS snap_id,
                  CAST(arg_max(captured_at, (seq, snap_id)) AS DATE) AS as_of
           FROM pages GROUP BY 1, 2),
c AS ({{chart_points}}),
w AS (
  SELECT n.crawl_id, n.part_id, n.as_of, c.point_pos, c.day, c.searches,
    (c.day <= n.as_of AND c.day >= n.as_of - INTERVAL 7 DAY) AS in_w,
    (c.day <= n.as_of AND c.day >= n.as_of - INTERVAL 3 MONTH) AS in_q,
    (c.day <= n.as_of AND c.day >= n.as_of - INTERVAL 6 MONTH) AS in_h
  FROM newest n JOIN c ON c.snap_id = n.snap_id
  WHERE c.day IS NOT NULL AND c.searches IS NOT NULL),
h AS (SELECT crawl_id, part_id, searches,
             ROW_NUMBER() OVER (PARTITION BY crawl_id, part_id ORDER BY day, point_pos) AS rn
      FROM w WHERE in_h),
ewm AS (
  SELECT crawl_id, part_id, rn, CAST(searches AS DOUBLE) AS y FROM h WHERE rn = 1
  UNION ALL
  SELECT h.crawl_id, h.part_id, h.rn, (1 - 2.0 / 31) * ewm.y + (2.0 / 31) * h.searches
  FROM ewm JOIN h ON h.crawl_id = ewm.crawl_id AND h.part_id = ewm.part_id AND h.rn = ewm.rn + 1),
last_y AS (SELECT crawl_id, part_id, arg_max(y, rn) AS y FROM ewm GROUP BY 1, 2),
g AS (SELECT crawl_id, part_id,
        COUNT(*) FILTER (WHERE in_w) AS wp, COUNT(*) FILTER (WHERE in_w AND searches = 0) AS wz,
        COUNT(*) FILTER (WHERE in_q) AS qp, COUNT(*) FILTER (WHERE in_q AND searches = 0) AS qz,
        COUNT(*) FILTER (WHERE in_h) AS hp
      FROM w GROUP BY 1, 2),
s AS (SELECT n.crawl_id, n.part_id, n.as_of,
             COALESCE(CASE WHEN g.wp = 0 THEN 0.0 ELSE g.wz / g.wp END, 0.0) AS ws,
             COALESCE(CASE WHEN g.qp = 0 THEN 0.0 ELSE g.qz / g.qp END, 0.0) AS qs,
             COALESCE(g.hp, 0) AS hp, last_y.y
      FROM newest n LEFT JOIN g USING (crawl_id, part_id) LEFT JOIN last_y USING (crawl_id, part_id))
SELECT crawl_id, part_id, as_of, (qs > 0.9 AND ws > 0.71) AS dormant,
       CASE WHEN qs > 0.9 AND ws > 0.71 THEN 0.0 WHEN hp = 0 THEN NULL ELSE y END AS rating
FROM s
