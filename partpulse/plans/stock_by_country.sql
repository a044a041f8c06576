-- Per country: offers, distinct parts and companies of usable offers.
WITH o AS ({{clean_offers}})
SELECT country, COUNT(*) AS offers, COUNT(DISTINCT part_id) AS parts,
       COUNT(DISTINCT company) AS companies
FROM o GROUP BY country
