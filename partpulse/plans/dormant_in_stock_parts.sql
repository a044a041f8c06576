-- Dormant charts with usable offers in the same run.
WITH o AS ({{clean_offers}}),
cs AS ({{chart_scores}})
SELECT o.crawl_id, o.part_id, COUNT(*) AS offers, COUNT(DISTINCT o.company) AS companies
FROM o JOIN cs USING (crawl_id, part_id)
WHERE cs.dormant GROUP BY 1, 2
