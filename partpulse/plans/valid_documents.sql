-- Stored documents that are one standard JSON object, with typed fields.
WITH v AS (
  SELECT doc_id, exported_at, doc FROM stored_products
  WHERE json_valid(doc) AND NOT regexp_matches(doc, '[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]')),
j AS (SELECT doc_id, exported_at, CAST(doc AS JSON) AS j FROM v),
o AS (SELECT * FROM j WHERE json_type(j) = 'OBJECT')
SELECT doc_id, exported_at,
  CASE WHEN json_type(j, '$."Mfr Part #"') = 'VARCHAR' THEN j->>'$."Mfr Part #"' END AS mfr_part,
  CASE WHEN json_type(j, '$.Product_Model') = 'VARCHAR' THEN j->>'$.Product_Model' END AS product_model,
  CASE WHEN json_type(j, '$.Product_Name') = 'VARCHAR' THEN j->>'$.Product_Name' END AS product_name,
  CASE WHEN json_type(j, '$.Price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
       THEN CAST(j->>'$.Price' AS DOUBLE) END AS price,
  CASE WHEN json_type(j, '$.Price') = 'VARCHAR' THEN j->>'$.Price' END AS price_text,
  CASE WHEN json_type(j, '$."Part Status"') = 'VARCHAR' THEN j->>'$."Part Status"' END AS part_status,
  CASE WHEN json_type(j, '$.Supplier') = 'VARCHAR' THEN j->>'$.Supplier' END AS supplier
FROM o
