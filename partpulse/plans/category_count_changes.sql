-- Stored count against the latest found count of each known category.
WITH f AS ({{extract_categories}}),
s AS (SELECT DISTINCT snap_id, captured_at FROM snapshots),
fs AS (SELECT f.*, s.captured_at FROM f JOIN s USING (snap_id)
       WHERE f.manufacturer IN (SELECT manufacturer FROM manufacturers WHERE manufacturer IS NOT NULL)),
latest AS (SELECT manufacturer, name, num_of_products AS found_count,
                  ROW_NUMBER() OVER (PARTITION BY manufacturer, name
                                     ORDER BY captured_at DESC, snap_id DESC, link_pos DESC) AS r FROM fs),
stored AS (SELECT manufacturer, name, num_of_products AS stored_count,
                  ROW_NUMBER() OVER (PARTITION BY manufacturer, name
                                     ORDER BY found_at ASC NULLS LAST, doc_id ASC) AS r FROM categories)
SELECT s.manufacturer, s.name, s.stored_count, l.found_count, l.found_count - s.stored_count AS change
FROM stored s JOIN latest l ON l.manufacturer = s.manufacturer AND l.name = s.name AND l.r = 1
WHERE s.r = 1
