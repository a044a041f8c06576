-- Product ids the catalog holds from several crawls.
WITH c AS ({{catalog_from_rows}})
SELECT product_id, COUNT(*) AS crawls, list_sort(list(crawl_id)) AS crawl_ids,
       coalesce(list_sort(list(DISTINCT product_model) FILTER (WHERE product_model IS NOT NULL)), []) AS models
FROM c WHERE product_id <> '' GROUP BY 1 HAVING COUNT(*) >= 2
