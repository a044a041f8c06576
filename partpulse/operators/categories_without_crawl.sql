-- Stored URLs no listing crawl started from.
SELECT url, COUNT(*) AS stored_rows, MIN(manufacturer) AS manufacturer FROM categories c
WHERE url IS NOT NULL AND NOT EXISTS (SELECT 1 FROM snapshots s WHERE s.kind = 'listing' AND s.subject = c.url)
GROUP BY 1
