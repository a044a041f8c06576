-- The registry after three runs: manufacturers of categories added, two names removed, names shown in listings added.
WITH r1 AS (
  SELECT manufacturer, doc_id, 0 AS added_in FROM manufacturers
  UNION ALL
  SELECT DISTINCT manufacturer, NULL, 1 FROM categories
  WHERE manufacturer NOT IN (SELECT manufacturer FROM manufacturers WHERE manufacturer IS NOT NULL)),
r2 AS (SELECT * FROM r1 WHERE manufacturer IS NULL OR manufacturer NOT IN ('Kelvara Passives', 'Oldcastle Micro'))
SELECT * FROM r2
UNION ALL
SELECT DISTINCT attrs['Manufacturer'], NULL, 3 FROM listing_rows
WHERE attrs['Manufacturer'] <> '' AND attrs['Manufacturer'] NOT IN (SELECT manufacturer FROM r2 WHERE manufacturer IS NOT NULL)
