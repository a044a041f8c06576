-- Registry names that collide after trimming, collapsing spaces and lower-casing.
SELECT lower(trim(regexp_replace(manufacturer, ' {2,}', ' ', 'g'), ' ')) AS folded, COUNT(*) AS rows,
       list_sort(list(manufacturer)) AS names
FROM manufacturers WHERE manufacturer IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
