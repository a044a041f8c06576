-- Unadjusted EWMA (span 30) at every usable point, by recursion.
WITH RECURSIVE h AS (
  SELECT crawl_id, part_id, point_pos, day, searches,
         ROW_NUMBER() OVER (PARTITION BY crawl_id, part_id ORDER BY day, point_pos) AS rn
  FROM demand WHERE day IS NOT NULL AND searches IS NOT NULL),
ewm AS (
  SELECT crawl_id, part_id, rn, CAST(searches AS DOUBLE) AS y FROM h WHERE rn = 1
  UNION ALL
  SELECT h.crawl_id, h.part_id, h.rn, (1 - 2.0 / 31) * ewm.y + (2.0 / 31) * h.searches
  FROM ewm JOIN h ON h.crawl_id = ewm.crawl_id AND h.part_id = ewm.part_id AND h.rn = ewm.rn + 1)
SELECT h.crawl_id, h.part_id, h.point_pos, h.day, h.searches, ewm.y AS ewma
FROM h JOIN ewm USING (crawl_id, part_id, rn)
