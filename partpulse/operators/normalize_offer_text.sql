-- Offer texts with LF, tab and CR deleted, space runs collapsed, ends trimmed.
SELECT part_id, crawl_id, row_pos,
  trim(regexp_replace(translate(quantity, chr(10) || chr(9) || chr(13), ''), ' {2,}', ' ', 'g'), ' ') AS quantity,
  trim(regexp_replace(translate(manufacturer, chr(10) || chr(9) || chr(13), ''), ' {2,}', ' ', 'g'), ' ') AS manufacturer,
  trim(regexp_replace(translate(company, chr(10) || chr(9) || chr(13), ''), ' {2,}', ' ', 'g'), ' ') AS company,
  trim(regexp_replace(translate(country, chr(10) || chr(9) || chr(13), ''), ' {2,}', ' ', 'g'), ' ') AS country
FROM offers
