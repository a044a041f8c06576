-- Result links and count labels of search pages read with regular expressions.
WITH p AS (SELECT DISTINCT ON (snap_id) snap_id, crawl_id, subject, url AS page_url, html
           FROM snapshots WHERE kind = 'search' AND html IS NOT NULL),
c AS (SELECT *, regexp_extract_all(html, '<td class="MuiTableCell-root MuiTableCell-body jss123">(.*?)</td>', 1) AS cells FROM p),
l AS (SELECT snap_id, crawl_id, subject, page_url,
             flatten(list_transform(cells, lambda x: regexp_extract_all(x, '<a [^>]*href="[^"]*"[^>]*>.*?</a>'))) AS links,
             flatten(list_transform(cells, lambda x: regexp_extract_all(x, '<span[^>]*>\s*<span[^>]*>(.*?)</span>', 1))) AS labels
      FROM c),
u AS (SELECT snap_id, crawl_id, subject, page_url, labels, unnest(links) AS a,
             unnest(range(1, len(links) + 1)) AS link_pos FROM l),
v AS (SELECT *, regexp_extract(a, 'href="([^"]*)"', 1) AS href,
             replace(regexp_replace(regexp_extract(a, '>(.*)</a>$', 1), '<[^>]*>', '', 'g'), '&amp;', '&') AS text,
             CASE WHEN link_pos <= len(labels) THEN replace(labels[link_pos], '&amp;', '&') END AS label
      FROM u),
w AS (SELECT *, replace(split_part(replace(replace(label, '(', ''), ')', ''), ' ', 1), ',', '') AS digits FROM v)
SELECT snap_id, crawl_id, CAST(link_pos AS INTEGER) AS link_pos, subject AS manufacturer,
  trim(regexp_replace(translate(text, chr(10) || chr(9) || chr(13), ''), ' {2,}', ' ', 'g'), ' ') AS name,
  CASE WHEN regexp_matches(href, '^[a-z]+://') THEN href
       WHEN starts_with(href, '/') THEN regexp_extract(page_url, '^([a-z]+://[^/]+)', 1) || href END AS url,
  label,
  CASE WHEN regexp_full_match(digits, '[0-9]+') THEN TRY_CAST(digits AS BIGINT) END AS num_of_products
FROM w
