-- Acceptance of every listing page.
SELECT crawl_id, seq, accepted FROM ({{accepted_pages}})
