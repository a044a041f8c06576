-- Known part ids equal to a watched one but for case and punctuation.
WITH v AS ({{valid_documents}}),
k AS (SELECT subject AS known_id, 'pages' AS source FROM snapshots WHERE kind IN ('stock', 'chart')
      UNION SELECT part_id, 'offers' FROM offers UNION SELECT part_id, 'demand' FROM demand
      UNION SELECT product_model, 'catalog' FROM v),
g AS (SELECT known_id, list_sort(list(source)) AS sources, upper(regexp_replace(known_id, '[^A-Za-z0-9]', '', 'g')) AS bare
      FROM k WHERE known_id IS NOT NULL GROUP BY 1),
w AS (SELECT part_id, COUNT(*) AS requests, upper(regexp_replace(part_id, '[^A-Za-z0-9]', '', 'g')) AS bare
      FROM watch_parts GROUP BY 1)
SELECT part_id, known_id, part_id = known_id AS exact, sources, requests
FROM w LEFT JOIN g ON w.bare = g.bare AND w.bare <> ''
