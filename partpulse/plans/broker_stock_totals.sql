WITH offer AS (
    SELECT DISTINCT ON (crawl_id, part_id, row_pos) crawl_id, part_id, row_pos, trim(quantity, ' ') AS shown, nullif(country, '') AS country
    FROM offers WHERE quantity IS NOT NULL AND quantity <> ''
), reading AS (
    SELECT *, regexp_full_match(shown, '([0-9]+|[0-9]{1,3}(,[0-9]{3})+)[Kk]?\+?')
              AND length(regexp_replace(shown, '[^0-9]', '', 'g')) BETWEEN 1 AND 12 AS readable
    FROM offer
)
SELECT crawl_id, part_id, country, count(*) AS offers,
       coalesce(sum(CASE WHEN readable THEN try_cast(regexp_replace(shown, '[^0-9]', '', 'g') AS BIGINT)
                                           * CASE WHEN shown ILIKE '%k%' THEN 1000 ELSE 1 END END), 0) AS quantity,
       count(*) FILTER (WHERE readable AND shown LIKE '%+') AS at_least,
       count(*) FILTER (WHERE NOT readable) AS unread
FROM reading GROUP BY crawl_id, part_id, country
