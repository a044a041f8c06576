-- Weekly totals of each part's latest chart.
WITH c AS (SELECT crawl_id, part_id, MAX(captured_at) AS cap FROM demand GROUP BY 1, 2),
l AS (SELECT part_id, arg_max(crawl_id, (cap, crawl_id)) AS crawl_id FROM c GROUP BY 1)
SELECT d.part_id, CAST(date_trunc('week', d.day) AS DATE) AS week_start, d.crawl_id,
       COUNT(*) AS points, SUM(d.searches) AS searches
FROM demand d JOIN l USING (part_id, crawl_id)
WHERE d.day IS NOT NULL AND d.searches IS NOT NULL
GROUP BY 1, 2, 3
