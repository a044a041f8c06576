-- Header-keyed rows of listing pages.
SELECT snap_id, crawl_id, seq, row_pos, has_next, attrs FROM ({{listing_page_rows}})
