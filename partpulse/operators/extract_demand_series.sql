-- Daily points of every chart page with their parse errors.
WITH c AS ({{chart_points}})
SELECT snap_id, crawl_id, part_id, point_pos, chart_part, day, searches,
       CASE WHEN day IS NULL AND searches IS NULL THEN 'date,count'
            WHEN day IS NULL THEN 'date' WHEN searches IS NULL THEN 'count' END AS error
FROM c
