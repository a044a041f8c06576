-- One row per capture with its copy count and html length.
SELECT snap_id, any_value(crawl_id) AS crawl_id, any_value(kind) AS kind, any_value(subject) AS subject,
       any_value(seq) AS seq, any_value(captured_at) AS captured_at,
       CAST(any_value(length(html)) AS BIGINT) AS html_chars, COUNT(*) AS copies
FROM snapshots GROUP BY 1
