-- Registry plus category manufacturers not present exactly.
SELECT doc_id, manufacturer FROM manufacturers
UNION ALL
SELECT NULL AS doc_id, manufacturer FROM (
  SELECT DISTINCT manufacturer FROM categories WHERE manufacturer IS NOT NULL
  EXCEPT SELECT manufacturer FROM manufacturers WHERE manufacturer IS NOT NULL)
