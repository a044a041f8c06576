-- Cleaned offers of each run with the rating of the same run's chart.
WITH o AS ({{clean_offers}}),
cs AS ({{chart_scores}})
SELECT o.crawl_id, o.part_id, o.row_pos, o.quantity, o.manufacturer, o.company, o.country, cs.rating
FROM o LEFT JOIN cs USING (crawl_id, part_id)
