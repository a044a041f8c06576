-- Rating of every demand chart.
SELECT crawl_id, part_id, as_of, week_zero_share, quarter_zero_share, dormant, rating
FROM ({{chart_scores}})
