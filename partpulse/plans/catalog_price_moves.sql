-- Price moves of each product between consecutive complete crawls.
WITH k AS ({{kept_rows}}),
l AS (SELECT crawl_id, product_id, arg_max(k, (seq, row_pos)) AS r FROM k GROUP BY 1, 2),
c AS (SELECT crawl_id, product_id, r.captured_at AS captured_at, r.attrs['Price'] AS price_text,
             CASE WHEN regexp_full_match(r.attrs['Price'], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CAST(r.attrs['Price'] AS DOUBLE) END AS price
      FROM l WHERE product_id <> ''),
o AS (SELECT *, LAG(crawl_id) OVER w AS prev_crawl_id, LAG(price_text) OVER w AS prev_price_text,
             LAG(price) OVER w AS prev_price
      FROM c WINDOW w AS (PARTITION BY product_id ORDER BY captured_at, crawl_id))
SELECT product_id, crawl_id, prev_crawl_id, price_text, prev_price_text, price, prev_price,
       price - prev_price AS change
FROM o WHERE prev_crawl_id IS NOT NULL
