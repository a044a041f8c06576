-- Per crawl: page counts, completion and yield.
WITH a AS ({{accepted_pages}}),
k AS ({{kept_rows}}),
y AS (SELECT crawl_id, COUNT(DISTINCT product_id) AS products FROM k GROUP BY 1)
SELECT crawl_id, COUNT(*) AS pages, COUNT(*) FILTER (WHERE accepted) AS accepted,
       COUNT(*) FILTER (WHERE eligible AND NOT accepted) AS stale,
       COUNT(*) FILTER (WHERE has_null_id) AS null_id_pages,
       MIN(end_seq) IS NOT NULL AS complete, MIN(end_seq) AS end_seq,
       COALESCE(MIN(y.products), 0) AS products, SUM(rows) AS rows
FROM a LEFT JOIN y USING (crawl_id) GROUP BY crawl_id
