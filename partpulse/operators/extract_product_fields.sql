-- Product fields of listing rows.
SELECT snap_id, row_pos, product_id, product_model, product_name, product_url, specs_url, image_url,
       supplier_url FROM ({{listing_page_rows}})
