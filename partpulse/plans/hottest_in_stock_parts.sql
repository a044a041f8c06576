-- Ten best in-stock parts rated above 1.0 in their latest run, with offers.
WITH o AS ({{clean_offers}}),
cs AS ({{chart_scores}}),
runs AS (SELECT o.crawl_id, o.part_id, cs.rating, cs.captured_max, COUNT(*) AS offers
         FROM o LEFT JOIN cs USING (crawl_id, part_id) GROUP BY 1, 2, 3, 4),
latest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY part_id ORDER BY captured_max DESC NULLS LAST,
                                                       crawl_id DESC) AS r
  FROM runs)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rating DESC, part_id) AS INTEGER) AS rank, part_id,
       crawl_id, rating, offers
FROM latest WHERE r = 1 AND rating > 1.0
ORDER BY rating DESC, part_id LIMIT 10
