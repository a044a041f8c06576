-- Products of each stored URL's newest complete crawl against its stored count label.
WITH pr AS (SELECT * FROM ({{listing_page_rows}}) WHERE subject IN (SELECT url FROM categories WHERE url IS NOT NULL)),
listing_rows AS (SELECT crawl_id, seq, row_pos, has_next, attrs, product_id, product_model, product_name, captured_at FROM pr),
built AS (SELECT crawl_id, COUNT(*) AS products FROM ({{catalog_from_rows}}) GROUP BY 1),
crawls AS (SELECT crawl_id, MAX(subject) AS url, MAX(captured_at) AS cap FROM pr GROUP BY 1),
newest AS (SELECT c.url, c.crawl_id, b.products,
                  ROW_NUMBER() OVER (PARTITION BY c.url ORDER BY c.cap DESC, c.crawl_id DESC) AS r
           FROM crawls c JOIN built b USING (crawl_id)),
stored AS (SELECT url, num_of_products AS stored_count,
                  ROW_NUMBER() OVER (PARTITION BY url ORDER BY found_at DESC NULLS LAST, doc_id DESC) AS r
           FROM categories WHERE url IS NOT NULL)
SELECT n.url, n.crawl_id, n.products, s.stored_count,
       CASE WHEN s.stored_count IS NULL OR s.stored_count = 0 THEN NULL
            ELSE CAST(n.products AS DOUBLE) / s.stored_count END AS coverage
FROM newest n JOIN stored s ON s.url = n.url AND s.r = 1 WHERE n.r = 1
