-- Full listing rows of accepted pages up to each crawl's end.
WITH a AS ({{accepted_pages}}),
r AS (SELECT DISTINCT ON (crawl_id, seq, row_pos) * FROM listing_rows)
SELECT r.* FROM r JOIN a USING (crawl_id, seq) WHERE a.accepted AND r.seq <= a.end_seq
