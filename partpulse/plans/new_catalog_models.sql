-- Catalog models the store does not hold yet.
WITH c AS ({{catalog_from_rows}}),
v AS ({{valid_documents}})
SELECT product_model, COUNT(*) AS catalog_rows FROM c
WHERE product_model IS NOT NULL AND product_model <> ''
  AND product_model NOT IN (SELECT product_model FROM v WHERE product_model IS NOT NULL)
GROUP BY 1
