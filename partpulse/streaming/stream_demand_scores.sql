-- The fully read stream equals the batch page scores.
SELECT * FROM ({{page_demand_scores}})
