-- Points of the six months up to each chart's capture day.
WITH d AS (
  SELECT crawl_id, part_id, point_pos, day, searches,
         CAST(MAX(captured_at) OVER (PARTITION BY crawl_id, part_id) AS DATE) AS as_of
  FROM demand)
SELECT crawl_id, part_id, point_pos, day, searches FROM d
WHERE day IS NOT NULL AND searches IS NOT NULL AND day <= as_of AND day >= as_of - INTERVAL 6 MONTH
