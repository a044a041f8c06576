-- Catalog rows of complete crawls.
WITH k AS ({{kept_rows}}),
l AS (SELECT crawl_id, product_id, arg_max(k, (seq, row_pos)) AS r FROM k GROUP BY 1, 2)
SELECT crawl_id, product_id, r.attrs['Mfr Part #'] AS mfr_part, r.product_model, r.product_name,
       CASE WHEN regexp_full_match(r.attrs['Price'], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(r.attrs['Price'] AS DOUBLE) END AS price,
       r.attrs['Price'] AS price_text, r.attrs['Part Status'] AS part_status, r.attrs['Supplier'] AS supplier
FROM l
