-- Runs and parts rated above 1.0, with their usable offer counts.
WITH o AS ({{clean_offers}}),
cs AS ({{chart_scores}})
SELECT o.crawl_id, o.part_id, cs.rating, COUNT(*) AS offers
FROM o JOIN cs USING (crawl_id, part_id)
GROUP BY 1, 2, 3 HAVING cs.rating > 1.0
