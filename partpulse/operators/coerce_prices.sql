-- Distinct listing price texts with their number where plain.
SELECT DISTINCT attrs['Price'] AS price_text,
       CASE WHEN regexp_full_match(attrs['Price'], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(attrs['Price'] AS DOUBLE) END AS price
FROM listing_rows WHERE attrs['Price'] IS NOT NULL
