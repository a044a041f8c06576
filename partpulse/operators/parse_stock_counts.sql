-- Distinct listing stock texts read with the count-label rule.
WITH t AS (SELECT DISTINCT attrs['Stock'] AS stock_text FROM listing_rows WHERE attrs['Stock'] IS NOT NULL),
c AS (SELECT stock_text, replace(split_part(replace(replace(stock_text, '(', ''), ')', ''), ' ', 1), ',', '') AS d FROM t)
SELECT stock_text, CASE WHEN regexp_full_match(d, '[0-9]+') THEN TRY_CAST(d AS BIGINT) END AS stock FROM c
