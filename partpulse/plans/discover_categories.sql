-- Found links of registry manufacturers not yet stored for them.
WITH f AS ({{extract_categories}})
SELECT snap_id, link_pos, manufacturer, name, url, num_of_products FROM f
WHERE manufacturer IN (SELECT manufacturer FROM manufacturers WHERE manufacturer IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM categories c WHERE c.manufacturer = f.manufacturer AND c.name = f.name)
