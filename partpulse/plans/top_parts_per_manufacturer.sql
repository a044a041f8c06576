-- Three best-rated parts of each offer manufacturer.
WITH r AS ({{rate_inventory_tables}}),
b AS (SELECT manufacturer, part_id, MAX(rating) AS rating FROM r WHERE rating IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY manufacturer ORDER BY rating DESC, part_id) AS rank FROM b)
SELECT manufacturer, CAST(rank AS INTEGER) AS rank, part_id, rating FROM k WHERE rank <= 3
