-- The newest version of every model in the catalog store.
SELECT product_model, doc_id, crawl_id, product_id, stored_at, mfr_part, product_name, price, price_text, part_status, supplier,
       COUNT(*) OVER (PARTITION BY product_model) AS versions
FROM ({{catalog_versions}}) WHERE product_model <> ''
QUALIFY ROW_NUMBER() OVER (PARTITION BY product_model ORDER BY stored_at DESC NULLS LAST, crawl_id DESC NULLS LAST,
                                                             product_id DESC NULLS LAST, doc_id DESC NULLS LAST) = 1
