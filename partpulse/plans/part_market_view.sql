-- Newest catalog version, and rating and offers of the latest run, of every part.
WITH c AS ({{update_catalog_store}}),
o AS ({{clean_offers}}),
s AS ({{demand_score}}),
t AS (SELECT crawl_id, MAX(captured_at) AS time FROM demand GROUP BY 1),
p AS (SELECT crawl_id, part_id FROM demand UNION SELECT crawl_id, part_id FROM o),
b AS (SELECT part_id, crawl_id FROM p LEFT JOIN t USING (crawl_id) WHERE part_id <> ''
      QUALIFY ROW_NUMBER() OVER (PARTITION BY part_id ORDER BY time DESC NULLS LAST, crawl_id DESC) = 1),
n AS (SELECT crawl_id, part_id, COUNT(*) AS offers, COUNT(DISTINCT company) AS companies, COUNT(DISTINCT country) AS countries
      FROM o GROUP BY 1, 2),
m AS (SELECT * FROM b LEFT JOIN s USING (crawl_id, part_id) LEFT JOIN n USING (crawl_id, part_id))
SELECT coalesce(c.product_model, m.part_id) AS part_id, c.product_model IS NOT NULL AS in_catalog, c.part_status, c.price,
       c.price_text, c.supplier, m.crawl_id, m.rating, coalesce(m.offers, 0) AS offers, coalesce(m.companies, 0) AS companies,
       coalesce(m.countries, 0) AS countries
FROM c FULL JOIN m ON c.product_model = m.part_id
