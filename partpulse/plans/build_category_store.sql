-- Links of registered manufacturers from the first discovery run that shows their name.
WITH r AS (SELECT crawl_id, ROW_NUMBER() OVER (ORDER BY MIN(captured_at) NULLS FIRST, crawl_id) AS run
           FROM snapshots WHERE kind = 'search' GROUP BY 1),
f AS (SELECT * FROM ({{extract_categories}}) JOIN r USING (crawl_id)
      WHERE manufacturer IN (SELECT manufacturer FROM manufacturers WHERE manufacturer IS NOT NULL))
SELECT snap_id, link_pos, run, crawl_id, manufacturer, name, url, num_of_products
FROM f QUALIFY run = MIN(run) OVER (PARTITION BY manufacturer, name)
