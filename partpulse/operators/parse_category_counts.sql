-- Every count label of the search pages with its parsed number.
WITH p AS (SELECT DISTINCT ON (snap_id) snap_id, html FROM snapshots WHERE kind = 'search' AND html IS NOT NULL),
c AS (SELECT snap_id, regexp_extract_all(html, '<td class="MuiTableCell-root MuiTableCell-body jss123">(.*?)</td>', 1) AS cells FROM p),
l AS (SELECT snap_id, flatten(list_transform(cells, lambda x: regexp_extract_all(x, '<span[^>]*>\s*<span[^>]*>(.*?)</span>', 1))) AS labels FROM c),
u AS (SELECT snap_id, unnest(labels) AS label, unnest(range(1, len(labels) + 1)) AS label_pos FROM l),
w AS (SELECT *, replace(split_part(replace(replace(label, '(', ''), ')', ''), ' ', 1), ',', '') AS digits FROM u)
SELECT snap_id, CAST(label_pos AS INTEGER) AS label_pos, label,
       CASE WHEN regexp_full_match(digits, '[0-9]+') THEN TRY_CAST(digits AS BIGINT) END AS num_of_products
FROM w
