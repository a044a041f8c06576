-- Offers of watched parts from their newest stock page, rated from the newest chart page.
WITH w AS (SELECT DISTINCT part_id FROM watch_parts WHERE part_id IS NOT NULL),
pages AS (SELECT DISTINCT ON (snap_id) snap_id, crawl_id, subject, seq FROM snapshots
          WHERE kind = 'stock' AND subject IN (SELECT part_id FROM w)),
newest AS (SELECT arg_max(snap_id, (seq, snap_id)) AS snap_id FROM pages GROUP BY crawl_id, subject),
o AS ({{extract_stock_offers}}),
co AS (SELECT o.crawl_id, o.part_id, o.row_pos, o.quantity,
              CASE WHEN o.manufacturer IS NULL OR o.manufacturer = '' THEN 'N/A' ELSE o.manufacturer END AS manufacturer,
              NULLIF(o.company, '') AS company, NULLIF(o.country, '') AS country
       FROM o JOIN newest n ON n.snap_id = o.snap_id
       WHERE o.quantity IS NOT NULL AND o.quantity <> ''),
ps AS ({{page_demand_scores}})
SELECT co.crawl_id, co.part_id, co.row_pos, co.quantity, co.manufacturer, co.company, co.country, ps.rating
FROM co LEFT JOIN ps USING (crawl_id, part_id)
