-- Last seen row per product of each complete crawl.
WITH k AS ({{kept_rows}})
SELECT crawl_id, product_id, arg_max(seq, (seq, row_pos)) AS seq, arg_max(row_pos, (seq, row_pos)) AS row_pos,
       arg_max(attrs, (seq, row_pos)) AS attrs
FROM k GROUP BY 1, 2
