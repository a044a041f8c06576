-- Stock and chart pages of watched parts, one row per capture.
SELECT DISTINCT snap_id, crawl_id, kind, subject, seq, captured_at FROM snapshots
WHERE kind IN ('stock', 'chart') AND subject IN (SELECT part_id FROM watch_parts)
