-- Watched parts with no usable offer on any stock page.
WITH o AS ({{extract_stock_offers}}),
ok AS (SELECT DISTINCT part_id FROM o WHERE quantity IS NOT NULL AND quantity <> ''),
w AS (SELECT part_id, COUNT(*) AS requests FROM watch_parts WHERE part_id IS NOT NULL GROUP BY 1)
SELECT part_id,
       CASE WHEN part_id IN (SELECT subject FROM snapshots WHERE kind = 'stock') THEN 'no_stock'
            ELSE 'no_page' END AS status,
       requests
FROM w WHERE part_id NOT IN (SELECT part_id FROM ok)
