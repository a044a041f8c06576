-- Registry without the two removed names (exact match).
SELECT doc_id, manufacturer FROM manufacturers
WHERE manufacturer IS NULL OR manufacturer NOT IN ('Kelvara Passives', 'Oldcastle Micro')
