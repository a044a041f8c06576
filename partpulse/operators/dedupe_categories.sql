-- One row per (manufacturer, name): the first stored, with copy counts.
WITH o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY manufacturer, name
                                        ORDER BY found_at ASC NULLS LAST, doc_id ASC) AS r,
                  COUNT(*) OVER (PARTITION BY manufacturer, name) AS copies
           FROM categories)
SELECT manufacturer, name, doc_id, url, num_of_products, copies FROM o WHERE r = 1
