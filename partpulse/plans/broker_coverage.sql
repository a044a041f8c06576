-- Per company: offers, distinct parts, runs and countries of usable offers.
WITH o AS ({{clean_offers}})
SELECT company, COUNT(*) AS offers, COUNT(DISTINCT part_id) AS parts,
       COUNT(DISTINCT crawl_id) AS runs, COUNT(DISTINCT country) AS countries
FROM o GROUP BY company
