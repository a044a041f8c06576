-- Demand rows of charts whose run and part have an offer with a quantity.
SELECT crawl_id, part_id, point_pos, day, searches FROM demand d
WHERE EXISTS (SELECT 1 FROM offers o WHERE o.crawl_id = d.crawl_id AND o.part_id = d.part_id
                AND o.quantity IS NOT NULL AND o.quantity <> '')
