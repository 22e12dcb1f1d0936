SELECT document_id, l.borough, l.block, l.lot, recorded_filed, doc_amount AS price
FROM real_deeds JOIN document_lots l USING (document_id)
WHERE doc_amount >= 10000
QUALIFY count(*) OVER (PARTITION BY document_id) = 1
