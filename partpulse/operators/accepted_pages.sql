-- Listing pages with acceptance decided by walking each crawl in seq order.
WITH RECURSIVE r AS (SELECT DISTINCT ON (crawl_id, seq, row_pos) crawl_id, seq, row_pos, has_next, product_id
           FROM listing_rows),
p AS (
  SELECT crawl_id, seq,
         list_sort(list(product_id) FILTER (WHERE product_id IS NOT NULL)) AS ids,
         bool_or(product_id IS NULL) AS has_null_id, bool_or(has_next) AS has_next, COUNT(*) AS rows,
         ROW_NUMBER() OVER (PARTITION BY crawl_id ORDER BY seq) AS rn
  FROM r GROUP BY 1, 2),
e AS (SELECT *, (NOT has_null_id AND len(coalesce(ids, [])) > 0) AS eligible FROM p),
walk AS (
  SELECT crawl_id, rn, CASE WHEN eligible THEN ids END AS last_ids, eligible AS accepted
  FROM e WHERE rn = 1
  UNION ALL
  SELECT e.crawl_id, e.rn,
         CASE WHEN e.eligible AND (walk.last_ids IS NULL OR e.ids <> walk.last_ids) THEN e.ids
              ELSE walk.last_ids END,
         e.eligible AND (walk.last_ids IS NULL OR e.ids <> walk.last_ids)
  FROM walk JOIN e ON e.crawl_id = walk.crawl_id AND e.rn = walk.rn + 1),
j AS (SELECT e.*, walk.accepted FROM e JOIN walk USING (crawl_id, rn))
SELECT crawl_id, seq, coalesce(ids, []) AS ids, has_null_id, has_next, rows, eligible, accepted,
       MIN(CASE WHEN accepted AND NOT has_next THEN seq END) OVER (PARTITION BY crawl_id) AS end_seq
FROM j
