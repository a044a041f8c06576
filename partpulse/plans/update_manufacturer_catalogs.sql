-- Catalog rows of each manufacturer's stored links; a crawl belongs to the first manufacturer that completes it.
WITH pages AS ({{listing_page_rows}}),
listing_rows AS (
  SELECT c.manufacturer || chr(1) || p.crawl_id AS crawl_id, p.seq, p.row_pos, p.has_next, p.attrs, p.product_id,
         p.product_model, p.product_name, p.captured_at
  FROM pages p JOIN (SELECT DISTINCT manufacturer, url FROM categories WHERE url IS NOT NULL) c ON p.subject = c.url),
built AS (SELECT split_part(b.crawl_id, chr(1), 1) AS manufacturer, split_part(b.crawl_id, chr(1), 2) AS own_crawl, b.*
          FROM ({{catalog_from_rows}}) b)
SELECT own_crawl AS crawl_id, manufacturer, * EXCLUDE (crawl_id, own_crawl, manufacturer) FROM built
QUALIFY manufacturer = MIN(manufacturer) OVER (PARTITION BY own_crawl)
