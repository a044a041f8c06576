-- The restartable rating ends with the one-shot rated offers.
SELECT * FROM ({{rate_inventory_tables}})
