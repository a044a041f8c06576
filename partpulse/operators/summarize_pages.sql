-- Per listing page: sorted ids, null-id flag, Next flag and row count.
WITH r AS (SELECT DISTINCT ON (crawl_id, seq, row_pos) crawl_id, seq, row_pos, has_next, product_id
           FROM listing_rows)
SELECT crawl_id, seq,
       coalesce(list_sort(list(product_id) FILTER (WHERE product_id IS NOT NULL)), []) AS product_ids,
       bool_or(product_id IS NULL) AS has_null_id, bool_or(has_next) AS has_next, COUNT(*) AS rows
FROM r GROUP BY 1, 2
