-- Per part the offers of its newest stored run, after offers rated from tables and then from pages were stored.
WITH first AS (
  SELECT t.*, d.run_at FROM ({{rate_inventory_tables}}) t
  LEFT JOIN (SELECT crawl_id, MAX(captured_at) AS run_at FROM demand GROUP BY 1) d USING (crawl_id)),
added AS (
  SELECT t.*, s.run_at FROM ({{rate_inventory}}) t
  LEFT JOIN (SELECT crawl_id, MAX(captured_at) AS run_at FROM snapshots GROUP BY 1) s USING (crawl_id)
  WHERE NOT EXISTS (SELECT 1 FROM first f WHERE f.crawl_id = t.crawl_id AND f.part_id = t.part_id)),
held AS (SELECT * FROM first UNION ALL BY NAME SELECT * FROM added),
ranked AS (SELECT *, DENSE_RANK() OVER (PARTITION BY part_id ORDER BY run_at DESC NULLS LAST, crawl_id DESC) AS place,
                  COUNT(DISTINCT crawl_id) OVER (PARTITION BY part_id) AS runs FROM held)
SELECT part_id, row_pos, crawl_id, run_at, quantity, manufacturer, company, country, rating, runs FROM ranked WHERE place = 1
