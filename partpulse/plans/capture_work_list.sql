-- Subjects never captured, unfinished or last captured over 30 days before 2024-12-31.
WITH listing_rows AS ({{listing_page_rows}}),
a AS ({{accepted_pages}}),
w AS (SELECT 'search' AS kind, manufacturer AS subject FROM manufacturers UNION SELECT 'listing', url FROM categories
      UNION SELECT 'stock', part_id FROM watch_parts),
s AS (SELECT kind, subject, COUNT(DISTINCT crawl_id) AS crawls,
             CAST(MAX(captured_at) FILTER (WHERE kind <> 'listing' OR crawl_id IN (SELECT crawl_id FROM a WHERE end_seq IS NOT NULL))
                  AS DATE) AS last_good
      FROM snapshots GROUP BY 1, 2),
r AS (SELECT kind, subject, last_good, coalesce(crawls, 0) AS crawls,
             CASE WHEN crawls IS NULL THEN 'never' WHEN last_good IS NULL THEN 'unfinished'
                  WHEN last_good < DATE '2024-12-31' - 30 THEN 'old' END AS reason
      FROM w LEFT JOIN s USING (kind, subject) WHERE subject IS NOT NULL)
SELECT kind, subject, reason, last_good, crawls FROM r WHERE reason IS NOT NULL
