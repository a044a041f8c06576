-- Pages, pages without rows, rows and faulty rows of every page kind and capture day.
WITH f AS (SELECT snap_id, num_of_products IS NULL AS faulty FROM ({{extract_categories}})
           UNION ALL SELECT snap_id, coalesce(product_id, '') = '' FROM ({{listing_page_rows}})
           UNION ALL SELECT snap_id, coalesce(quantity, '') = '' FROM ({{extract_stock_offers}})
           UNION ALL SELECT snap_id, error IS NOT NULL FROM ({{extract_demand_series}})),
g AS (SELECT snap_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE faulty) AS bad FROM f GROUP BY 1),
p AS (SELECT DISTINCT ON (snap_id) snap_id, kind, CAST(captured_at AS DATE) AS day FROM snapshots
      WHERE kind IN ('search', 'listing', 'stock', 'chart'))
SELECT kind, day, COUNT(*) AS pages, COUNT(*) FILTER (WHERE n IS NULL) AS empty_pages, coalesce(SUM(n), 0) AS rows,
       coalesce(SUM(bad), 0) AS faulty_rows
FROM p LEFT JOIN g USING (snap_id) GROUP BY 1, 2
