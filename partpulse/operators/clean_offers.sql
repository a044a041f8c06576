-- Usable offers: one copy per key, a quantity present, blanks normalized.
SELECT DISTINCT crawl_id, part_id, row_pos, quantity,
       CASE WHEN manufacturer IS NULL OR manufacturer = '' THEN 'N/A' ELSE manufacturer END AS manufacturer,
       NULLIF(company, '') AS company, NULLIF(country, '') AS country
FROM offers WHERE quantity IS NOT NULL AND quantity <> ''
