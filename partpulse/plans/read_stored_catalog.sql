-- Every stored document with its validity and typed fields.
WITH v AS ({{valid_documents}})
SELECT s.doc_id, v.doc_id IS NOT NULL AS valid, v.mfr_part, v.product_model, v.product_name,
       v.price, v.price_text, v.part_status, v.supplier
FROM stored_products s LEFT JOIN v USING (doc_id)
