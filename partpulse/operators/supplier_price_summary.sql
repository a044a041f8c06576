-- Per supplier of the catalog: counts and price statistics.
WITH c AS ({{catalog_from_rows}})
SELECT supplier, COUNT(*) AS products, COUNT(price) AS priced, MIN(price) AS min_price,
       MAX(price) AS max_price, AVG(price) AS avg_price,
       COUNT(*) FILTER (WHERE price_text IS NOT NULL AND price IS NULL) AS text_prices
FROM c GROUP BY 1
