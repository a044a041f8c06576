-- Rated offers from pages and from tables, duplicates kept.
SELECT 'pages' AS source, * FROM ({{rate_inventory}})
UNION ALL
SELECT 'tables' AS source, * FROM ({{rate_inventory_tables}})
