SELECT l.borough, l.block, l.lot, document_id, recorded_filed, doc_amount, name
FROM real_deeds JOIN document_lots l USING (document_id) JOIN document_names USING (document_id)
WHERE party_type = 2
QUALIFY rank() OVER (
    PARTITION BY l.borough, l.block, l.lot ORDER BY recorded_filed DESC, document_id DESC) = 1
