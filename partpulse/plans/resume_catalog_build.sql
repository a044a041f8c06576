-- The restartable build ends with the one-shot catalog.
SELECT * FROM ({{catalog_from_rows}})
