-- Points cut out of every chart page (one copy per page), with parse errors.
WITH p AS (SELECT DISTINCT ON (snap_id) snap_id, crawl_id, subject AS part_id, seq, captured_at, html
           FROM snapshots WHERE kind = 'chart'),
s AS (SELECT *, strpos(html, '"_dataSource":"[') AS s0 FROM p),
e AS (SELECT *, CASE WHEN s0 > 0 THEN strpos(substr(html, s0 + 16), ',"_layout"') ELSE 0 END AS e0 FROM s),
pl AS (SELECT snap_id, crawl_id, part_id, seq, captured_at,
              regexp_extract_all(substr(html, s0 + 16, e0 - 1), '\{[^{}]*\}') AS recs
       FROM e WHERE s0 > 0 AND e0 > 0),
r AS (SELECT snap_id, crawl_id, part_id, seq, captured_at, unnest(recs) AS rec,
             unnest(range(len(recs))) AS point_pos FROM pl),
f AS (SELECT *, substr(rec, 2, length(rec) - 2) AS body FROM r),
g AS (SELECT *, split_part(body, ',', 1) AS part_field,
             regexp_extract(body, ',([^,]*)$', 1) AS count_field,
             regexp_extract(body, '^[^,]*,(.*),[^,]*$', 1) AS mid FROM f),
h AS (SELECT *,
        TRY(make_date(CAST(regexp_extract(mid, 'new Date\(\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)', 1) AS INTEGER),
                      CAST(regexp_extract(mid, 'new Date\(\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)', 2) AS INTEGER) + 1,
                      CAST(regexp_extract(mid, 'new Date\(\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)', 3) AS INTEGER)))
          AS day0,
        regexp_matches(mid, 'new Date\(\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)') AS has_date,
        trim(split_part(count_field, ':', -1), ' ') AS count_text FROM g)
SELECT snap_id, crawl_id, part_id, seq, captured_at, CAST(point_pos AS INTEGER) AS point_pos,
       regexp_replace(split_part(part_field, ':', 2), '[^A-Za-z0-9]', '', 'g') AS chart_part,
       CASE WHEN has_date THEN day0 END AS day,
       CASE WHEN regexp_full_match(count_text, '[0-9]+') THEN TRY_CAST(count_text AS BIGINT) END AS searches
FROM h
