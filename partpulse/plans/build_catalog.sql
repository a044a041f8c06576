-- Catalog of complete crawls of stored category URLs, read from listing pages.
WITH listing_rows AS (
  SELECT crawl_id, seq, row_pos, has_next, attrs, product_id, product_model, product_name, captured_at
  FROM ({{listing_page_rows}}) WHERE subject IN (SELECT url FROM categories WHERE url IS NOT NULL))
SELECT * FROM ({{catalog_from_rows}})
