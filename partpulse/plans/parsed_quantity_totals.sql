-- Per run and part: offers, plain-number quantities and their total.
WITH o AS ({{clean_offers}}),
q AS (SELECT *, CASE WHEN regexp_full_match(trim(quantity, ' '), '([0-9]{1,3}(,[0-9]{3})+|[0-9]+)')
                     THEN CAST(replace(trim(quantity, ' '), ',', '') AS BIGINT) END AS n
      FROM o)
SELECT crawl_id, part_id, COUNT(*) AS offers, COUNT(n) AS parsed,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS total
FROM q GROUP BY 1, 2
