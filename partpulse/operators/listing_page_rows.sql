-- Rows of listing pages read with regular expressions (the pages are well formed).
WITH p AS (SELECT DISTINCT ON (snap_id) snap_id, crawl_id, subject, seq, url, html, captured_at
           FROM snapshots WHERE kind = 'listing' AND html IS NOT NULL),
t AS (SELECT *, regexp_extract(html, '(?s)<table class="MuiTable-root" id="[^"]*data-table[^"]*"[^>]*>(.*?)</table>', 1) AS tbl,
             regexp_matches(html, '<div data-testid="pagination-container"[^>]*>(<button[^>]*>[^<]*</button>)*<button[^>]*title="Next Page"') AS has_next,
             regexp_extract(url, '^([a-z]+://[^/]+)', 1) AS origin
      FROM p),
h AS (SELECT *, list_transform(
        regexp_extract_all(regexp_extract(tbl, '(?s)<thead[^>]*>\s*<tr[^>]*>(.*?)</tr>', 1), '(?s)<th[^>]*>(.*?)</th>', 1),
        lambda x: trim(regexp_replace(translate(replace(replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'),
              '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), chr(10) || chr(9) || chr(13), ''), ' {2,}', ' ', 'g'), ' ')) AS headers,
        regexp_extract_all(regexp_extract(tbl, '(?s)<tbody[^>]*>(.*?)</tbody>', 1), '(?s)<tr[^>]*>(.*?)</tr>', 1) AS trs
      FROM t),
r AS (SELECT snap_id, crawl_id, subject, seq, captured_at, has_next, origin, headers,
             unnest(trs) AS tr, unnest(range(1, len(trs) + 1)) AS row_pos FROM h),
c AS (SELECT *, regexp_extract_all(tr, '(?s)<td[^>]*>.*?</td>') AS tds FROM r),
k AS (SELECT * FROM c WHERE len(headers) > 0 AND len(tds) = len(headers)),
cells AS (SELECT snap_id, row_pos, unnest(headers) AS key, unnest(tds) AS td, unnest(range(1, len(tds) + 1)) AS i FROM k),
vals AS (SELECT snap_id, row_pos, key, i,
           regexp_extract(td, '(?s)^<td[^>]*>(.*)</td>$', 1) AS inner_html FROM cells),
vals2 AS (SELECT *, CASE WHEN regexp_matches(inner_html, '^\s*<span>\s*<div')
            THEN array_to_string(list_transform(
                   regexp_extract_all(regexp_extract(inner_html, '(?s)^\s*<span>(.*?)</span>', 1), '(?s)<div[^>]*>(.*?)</div>', 1),
                   lambda x: trim(regexp_replace(translate(replace(replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'),
                     '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), chr(10) || chr(9) || chr(13), ''), ' {2,}', ' ', 'g'), ' ')), chr(10))
            ELSE trim(regexp_replace(translate(replace(replace(replace(regexp_replace(inner_html, '<[^>]*>', '', 'g'),
                     '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), chr(10) || chr(9) || chr(13), ''), ' {2,}', ' ', 'g'), ' ') END AS value
          FROM vals),
last AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY snap_id, row_pos, key ORDER BY i DESC) AS rr FROM vals2),
attrs AS (SELECT snap_id, row_pos, map_from_entries(list(struct_pack(k := key, v := value) ORDER BY i)) AS attrs
          FROM last WHERE rr = 1 GROUP BY 1, 2),
prod AS (SELECT snap_id, row_pos,
           list_filter(tds, lambda x: regexp_matches(x, '^<td[^>]*data-atag="tr-product"'))[-1] AS ptd,
           list_filter(tds, lambda x: regexp_matches(x, '^<td[^>]*data-atag="tr-supplier"'))[-1] AS std
         FROM k),
pf AS (SELECT *,
         regexp_extract(ptd, '(?s)<a [^>]*data-product-id="([^"]*)"[^>]*href="([^"]*)"[^>]*>(.*?)</a>', ['id', 'href', 'text']) AS link,
         regexp_matches(ptd, '<a [^>]*data-product-id="[^"]*"[^>]*href="') AS has_link,
         regexp_extract(ptd, '(?s)<div [^>]*data-testid="[^"]*product-description[^"]*"[^>]*>(.*?)</div>', 1) AS name_html,
         regexp_matches(ptd, '<div [^>]*data-testid="[^"]*product-description') AS has_name,
         regexp_extract(ptd, '<div [^>]*track-data="[^"]*asset_type=Datasheet[^"]*"[^>]*>\s*<a [^>]*href="([^"]*)"', 1) AS specs,
         regexp_matches(ptd, '<div [^>]*track-data="[^"]*asset_type=Datasheet[^"]*"[^>]*>\s*<a [^>]*href="') AS has_specs,
         regexp_extract(ptd, '<img [^>]*data-testid="[^"]*product-image[^"]*"[^>]*src="([^"]*)"', 1) AS image,
         regexp_matches(ptd, '<img [^>]*data-testid="[^"]*product-image[^"]*"[^>]*src="') AS has_image,
         regexp_extract(std, '^<td[^>]*>\s*<a [^>]*href="([^"]*)"', 1) AS shref,
         regexp_matches(std, '^<td[^>]*>\s*<a [^>]*href="') AS has_shref
       FROM prod)
SELECT k.snap_id, k.crawl_id, k.subject, k.seq, CAST(k.row_pos AS INTEGER) AS row_pos, k.has_next, a.attrs,
  CASE WHEN ptd IS NULL THEN NULL WHEN has_link THEN replace(link.id, '&amp;', '&') ELSE '' END AS product_id,
  CASE WHEN ptd IS NULL THEN NULL WHEN has_link THEN trim(regexp_replace(translate(replace(regexp_replace(link.text, '<[^>]*>', '', 'g'), '&amp;', '&'), chr(10) || chr(9) || chr(13), ''), ' {2,}', ' ', 'g'), ' ') ELSE '' END AS product_model,
  CASE WHEN ptd IS NULL THEN NULL WHEN has_name THEN trim(regexp_replace(translate(replace(regexp_replace(name_html, '<[^>]*>', '', 'g'), '&amp;', '&'), chr(10) || chr(9) || chr(13), ''), ' {2,}', ' ', 'g'), ' ') ELSE '' END AS product_name,
  CASE WHEN ptd IS NULL THEN NULL WHEN NOT has_link THEN ''
       WHEN regexp_matches(link.href, '^[a-z]+://') THEN link.href
       WHEN starts_with(link.href, '//') THEN 'https:' || link.href ELSE k.origin || link.href END AS product_url,
  CASE WHEN ptd IS NULL THEN NULL WHEN NOT has_specs THEN ''
       WHEN regexp_matches(specs, '^[a-z]+://') THEN specs
       WHEN starts_with(specs, '//') THEN 'https:' || specs ELSE 'https://' || specs END AS specs_url,
  CASE WHEN ptd IS NULL THEN NULL WHEN NOT has_image THEN ''
       WHEN regexp_matches(image, '^[a-z]+://') THEN image
       WHEN starts_with(image, '//') THEN 'https:' || image ELSE 'https://' || image END AS image_url,
  CASE WHEN std IS NULL THEN NULL WHEN NOT has_shref THEN ''
       WHEN regexp_matches(shref, '^[a-z]+://') THEN shref
       WHEN starts_with(shref, '//') THEN 'https:' || shref ELSE k.origin || shref END AS supplier_url,
  k.captured_at
FROM k JOIN attrs a USING (snap_id, row_pos) JOIN pf USING (snap_id, row_pos)
