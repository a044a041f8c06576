-- The fully read stream equals the batch stock offers.
SELECT * FROM ({{extract_stock_offers}})
