-- Last capture per kind and subject, with distinct capture counts.
SELECT kind, subject, arg_max(snap_id, (captured_at, snap_id)) AS snap_id,
       arg_max(crawl_id, (captured_at, snap_id)) AS crawl_id, arg_max(seq, (captured_at, snap_id)) AS seq,
       MAX(captured_at) AS captured_at, COUNT(DISTINCT snap_id) AS pages
FROM snapshots GROUP BY 1, 2
