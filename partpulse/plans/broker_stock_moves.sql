-- Per part, run after its first and company: offers and quantity against the part's run before.
WITH offer AS (
  SELECT DISTINCT ON (crawl_id, part_id, row_pos) crawl_id, part_id, nullif(company, '') AS company, trim(quantity, ' ') AS shown
  FROM offers WHERE quantity IS NOT NULL AND quantity <> ''),
number AS (
  SELECT *, CASE WHEN regexp_full_match(shown, '([0-9]+|[0-9]{1,3}(,[0-9]{3})+)[Kk]?\+?')
                      AND length(regexp_replace(shown, '[^0-9]', '', 'g')) BETWEEN 1 AND 12
                 THEN try_cast(regexp_replace(shown, '[^0-9]', '', 'g') AS BIGINT) * CASE WHEN shown ILIKE '%k%' THEN 1000 ELSE 1 END END AS n
  FROM offer),
stock AS (SELECT part_id, crawl_id, company, COUNT(*) AS offers, CAST(coalesce(SUM(n), 0) AS BIGINT) AS quantity FROM number GROUP BY 1, 2, 3),
runs AS (
  SELECT p.part_id, p.crawl_id, LAG(p.crawl_id) OVER (PARTITION BY p.part_id ORDER BY t.time NULLS FIRST, p.crawl_id) AS prev_crawl_id
  FROM (SELECT part_id, crawl_id FROM offer UNION SELECT part_id, crawl_id FROM demand) p
  LEFT JOIN (SELECT crawl_id, MAX(captured_at) AS time FROM demand GROUP BY 1) t USING (crawl_id)),
companies AS (
  SELECT r.part_id, r.crawl_id, r.prev_crawl_id, s.company FROM runs r
  JOIN stock s ON s.part_id = r.part_id AND s.crawl_id IN (r.crawl_id, r.prev_crawl_id) WHERE r.prev_crawl_id IS NOT NULL GROUP BY ALL),
moves AS (
  SELECT c.part_id, c.crawl_id, c.company, c.prev_crawl_id, coalesce(p.offers, 0) AS prev_offers, coalesce(n.offers, 0) AS offers,
         coalesce(p.quantity, 0) AS prev_quantity, coalesce(n.quantity, 0) AS quantity
  FROM companies c
  LEFT JOIN stock n ON n.part_id = c.part_id AND n.crawl_id = c.crawl_id AND n.company IS NOT DISTINCT FROM c.company
  LEFT JOIN stock p ON p.part_id = c.part_id AND p.crawl_id = c.prev_crawl_id AND p.company IS NOT DISTINCT FROM c.company)
SELECT *, CASE WHEN prev_offers = 0 THEN 'new' WHEN offers = 0 THEN 'gone' WHEN quantity > prev_quantity THEN 'more'
               WHEN quantity < prev_quantity THEN 'less' ELSE 'same' END AS move
FROM moves
