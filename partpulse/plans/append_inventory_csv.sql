-- The CSV read back: rated offers in file column order.
SELECT quantity, manufacturer, company, country, rating, part_id FROM ({{rate_inventory_tables}})
