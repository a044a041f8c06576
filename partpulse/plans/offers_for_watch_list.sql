-- Latest rated run of every watched part (ids trimmed).
WITH o AS ({{clean_offers}}),
cs AS ({{chart_scores}}),
runs AS (SELECT o.crawl_id, o.part_id, cs.rating, cs.captured_max, COUNT(*) AS offers
         FROM o LEFT JOIN cs USING (crawl_id, part_id) GROUP BY 1, 2, 3, 4),
latest AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY part_id ORDER BY captured_max DESC NULLS LAST,
                                                              crawl_id DESC) AS r FROM runs),
w AS (SELECT DISTINCT trim(part_id, ' ') AS part_id FROM watch_parts WHERE part_id IS NOT NULL)
SELECT w.part_id, l.crawl_id, l.rating, COALESCE(l.offers, 0) AS offers
FROM w LEFT JOIN (SELECT * FROM latest WHERE r = 1) l USING (part_id)
