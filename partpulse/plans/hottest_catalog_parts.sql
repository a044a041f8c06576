-- Ten stored models in stock with the best latest rating above 1.0.
WITH v AS ({{valid_documents}}),
m AS (SELECT product_model AS part_id, COUNT(*) AS stored_docs FROM v
      WHERE product_model IS NOT NULL AND product_model <> '' GROUP BY 1),
o AS ({{clean_offers}}),
cs AS ({{chart_scores}}),
runs AS (SELECT DISTINCT o.crawl_id, o.part_id, cs.rating, cs.captured_max
         FROM o LEFT JOIN cs USING (crawl_id, part_id)),
latest AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY part_id ORDER BY captured_max DESC NULLS LAST,
                                                              crawl_id DESC) AS r FROM runs)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rating DESC, part_id) AS INTEGER) AS rank, part_id, rating, stored_docs
FROM latest JOIN m USING (part_id) WHERE r = 1 AND rating > 1.0
ORDER BY rating DESC, part_id LIMIT 10
