-- Rows of accepted pages up to each crawl's end.
WITH a AS ({{accepted_pages}}),
r AS (SELECT DISTINCT crawl_id, seq, row_pos, product_id FROM listing_rows)
SELECT r.crawl_id, r.seq, r.row_pos, r.product_id, a.end_seq
FROM r JOIN a USING (crawl_id, seq) WHERE a.accepted AND r.seq <= a.end_seq
