-- The fully read stream equals the batch catalog.
SELECT * FROM ({{catalog_from_rows}})
