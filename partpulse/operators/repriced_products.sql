-- Products of complete crawls shown at two or more price texts.
WITH k AS ({{kept_rows}}),
p AS (SELECT crawl_id, product_id, attrs['Price'] AS price_text, MIN((seq, row_pos)) AS first_pos
      FROM k WHERE product_id <> '' GROUP BY 1, 2, 3),
g AS (SELECT crawl_id, product_id, COUNT(*) AS n,
             list(price_text ORDER BY first_pos) AS prices FROM p GROUP BY 1, 2),
kept AS (SELECT crawl_id, product_id, arg_max(attrs['Price'], (seq, row_pos)) AS kept_price
         FROM k WHERE product_id <> '' GROUP BY 1, 2)
SELECT g.crawl_id, g.product_id, g.prices, kept.kept_price FROM g JOIN kept USING (crawl_id, product_id)
WHERE g.n >= 2
