-- Every version in a catalog store of exported documents and crawled products.
WITH k AS ({{kept_rows}}),
l AS (SELECT crawl_id, product_id, arg_max(captured_at, (seq, row_pos)) AS stored_at FROM k GROUP BY 1, 2),
c AS ({{catalog_from_rows}}),
v AS ({{valid_documents}})
SELECT product_model, NULL AS doc_id, crawl_id, product_id, stored_at, mfr_part, product_name, price, price_text,
       part_status, supplier FROM c JOIN l USING (crawl_id, product_id)
UNION ALL
SELECT product_model, doc_id, NULL, NULL, exported_at, mfr_part, product_name, price, price_text, part_status, supplier FROM v
