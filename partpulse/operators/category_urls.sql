-- Every stored category row (no manufacturer filter).
SELECT doc_id, manufacturer, name, url FROM categories
