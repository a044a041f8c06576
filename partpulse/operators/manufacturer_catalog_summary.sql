-- Per listed manufacturer: catalog counts and price range.
WITH k AS ({{kept_rows}}),
l AS (SELECT crawl_id, product_id, arg_max(attrs, (seq, row_pos)) AS attrs FROM k GROUP BY 1, 2),
v AS (SELECT attrs['Manufacturer'] AS manufacturer, attrs['Part Status'] AS status,
             CASE WHEN regexp_full_match(attrs['Price'], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CAST(attrs['Price'] AS DOUBLE) END AS price FROM l)
SELECT manufacturer, COUNT(*) AS products, COUNT(*) FILTER (WHERE status = 'Active') AS active,
       COUNT(*) FILTER (WHERE status = 'Obsolete') AS obsolete, COUNT(price) AS priced,
       MIN(price) AS min_price, MAX(price) AS max_price
FROM v GROUP BY 1
