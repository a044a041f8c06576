WITH chart AS (
    SELECT crawl_id, part_id, max(captured_at) AS newest FROM demand GROUP BY crawl_id, part_id
), point AS (
    SELECT *, row_number() OVER (PARTITION BY part_id, day ORDER BY newest DESC, crawl_id DESC, point_pos DESC) AS place
    FROM demand JOIN chart USING (crawl_id, part_id) WHERE day IS NOT NULL AND searches IS NOT NULL
)
SELECT part_id, day, max(searches) FILTER (WHERE place = 1) AS searches, max(crawl_id) FILTER (WHERE place = 1) AS crawl_id,
       count(DISTINCT crawl_id) AS charts, min(searches) AS lowest, max(searches) AS highest
FROM point GROUP BY part_id, day
