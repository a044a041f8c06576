-- Ten best parts by the rating of their latest rated run.
WITH o AS ({{clean_offers}}),
cs AS ({{chart_scores}}),
runs AS (SELECT DISTINCT o.crawl_id, o.part_id, cs.rating, cs.captured_max
         FROM o LEFT JOIN cs USING (crawl_id, part_id)),
latest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY part_id ORDER BY captured_max DESC NULLS LAST,
                                                       crawl_id DESC) AS r
  FROM runs)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rating DESC, part_id) AS INTEGER) AS rank, part_id, rating
FROM latest WHERE r = 1 AND rating IS NOT NULL
ORDER BY rating DESC, part_id LIMIT 10
