-- Models whose new catalog row differs in status or price from the latest stored document.
WITH k AS ({{kept_rows}}),
l AS (SELECT crawl_id, product_id, arg_max(k, (seq, row_pos)) AS r FROM k GROUP BY 1, 2),
c AS (SELECT crawl_id, product_id, r.product_model, r.captured_at, r.attrs['Part Status'] AS part_status,
             CASE WHEN regexp_full_match(r.attrs['Price'], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN CAST(r.attrs['Price'] AS DOUBLE) END AS price FROM l),
built AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_model
                                       ORDER BY captured_at DESC, crawl_id DESC, product_id DESC) AS rn
          FROM c WHERE product_model IS NOT NULL AND product_model <> ''),
v AS ({{valid_documents}}),
st AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_model ORDER BY exported_at DESC NULLS LAST,
                                                                      doc_id DESC) AS rn
       FROM v WHERE product_model IS NOT NULL AND product_model <> '')
SELECT b.product_model, s.part_status AS stored_status, b.part_status, s.price AS stored_price, b.price,
       s.doc_id AS stored_doc_id, b.crawl_id
FROM built b JOIN st s ON s.product_model = b.product_model AND s.rn = 1
WHERE b.rn = 1 AND (s.part_status IS DISTINCT FROM b.part_status OR s.price IS DISTINCT FROM b.price)
