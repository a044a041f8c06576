-- Per night: links, catalog rows and offers added, and what each store then holds.
WITH nights AS (SELECT crawl_id, CAST(MAX(captured_at) AS DATE) AS night FROM snapshots GROUP BY 1),
found AS (
  SELECT f.*, n.night FROM ({{extract_categories}}) f JOIN nights n USING (crawl_id)
  WHERE f.manufacturer IN (SELECT manufacturer FROM manufacturers WHERE manufacturer IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.manufacturer = f.manufacturer AND c.name = f.name)),
links AS (SELECT * FROM found QUALIFY night = MIN(night) OVER (PARTITION BY manufacturer, name)),
urls AS (SELECT url, MIN(since) AS since FROM (
           SELECT url, DATE '0001-01-01' AS since FROM categories UNION ALL SELECT url, night FROM links)
         WHERE url IS NOT NULL GROUP BY 1),
listing_rows AS (
  SELECT p.crawl_id, p.seq, p.row_pos, p.has_next, p.attrs, p.product_id, p.product_model, p.product_name, p.captured_at
  FROM ({{listing_page_rows}}) p JOIN nights n USING (crawl_id) JOIN urls u ON u.url = p.subject WHERE u.since <= n.night),
added AS (
  SELECT night, 1 AS link, 0 AS product, 0 AS offer FROM links
  UNION ALL SELECT n.night, 0, 1, 0 FROM ({{catalog_from_rows}}) b JOIN nights n USING (crawl_id)
  UNION ALL SELECT n.night, 0, 0, 1 FROM ({{rate_inventory}}) r JOIN nights n USING (crawl_id)
  UNION ALL SELECT DISTINCT night, 0, 0, 0 FROM nights),
report AS (SELECT night, SUM(link) AS new_links, SUM(product) AS new_products, SUM(offer) AS new_offers FROM added GROUP BY 1)
SELECT night, CAST(new_links AS BIGINT) AS new_links, CAST(new_products AS BIGINT) AS new_products, CAST(new_offers AS BIGINT) AS new_offers,
       CAST((SELECT COUNT(*) FROM categories) + SUM(new_links) OVER (ORDER BY night) AS BIGINT) AS all_links,
       CAST(SUM(new_products) OVER (ORDER BY night) AS BIGINT) AS all_products, CAST(SUM(new_offers) OVER (ORDER BY night) AS BIGINT) AS all_offers
FROM report
