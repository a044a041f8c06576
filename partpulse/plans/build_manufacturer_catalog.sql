-- Catalog build limited to the stored URLs of 'Kelvara Passives'.
WITH listing_rows AS (
  SELECT crawl_id, seq, row_pos, has_next, attrs, product_id, product_model, product_name, captured_at
  FROM ({{listing_page_rows}})
  WHERE subject IN (SELECT url FROM categories WHERE url IS NOT NULL AND manufacturer = 'Kelvara Passives'))
SELECT * FROM ({{catalog_from_rows}})
