-- Rating moves between consecutive charts of a part.
WITH cs AS ({{chart_scores}}),
o AS (SELECT part_id, crawl_id, rating,
             LAG(crawl_id) OVER (PARTITION BY part_id ORDER BY captured_max, crawl_id) AS prev_crawl_id,
             LAG(rating) OVER (PARTITION BY part_id ORDER BY captured_max, crawl_id) AS prev_rating
      FROM cs)
SELECT part_id, crawl_id, prev_crawl_id, rating, prev_rating, rating - prev_rating AS change
FROM o WHERE prev_crawl_id IS NOT NULL
