-- Share of points at each search count over the trailing three months.
WITH d AS (
  SELECT crawl_id, part_id, day, searches,
         CAST(MAX(captured_at) OVER (PARTITION BY crawl_id, part_id) AS DATE) AS as_of
  FROM demand),
q AS (
  SELECT * FROM d WHERE day IS NOT NULL AND searches IS NOT NULL AND day <= as_of
                    AND day >= as_of - INTERVAL 3 MONTH)
SELECT crawl_id, part_id, searches, COUNT(*) AS points,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY crawl_id, part_id) AS share
FROM q GROUP BY 1, 2, 3
