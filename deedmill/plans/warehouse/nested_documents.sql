WITH lot_lists AS (
    SELECT document_id, list(struct_pack(borough, block, lot) ORDER BY borough, block, lot) AS lots
    FROM document_lots GROUP BY document_id
), party_lists AS (
    SELECT document_id,
           list(struct_pack(party_type, name) ORDER BY party_type, name NULLS FIRST) AS parties
    FROM (SELECT DISTINCT document_id, party_type, name FROM latest_real_parties)
    GROUP BY document_id
), id_lists AS (
    SELECT document_id, list_sort(list(DISTINCT reference_by_doc_id)) AS cited_ids
    FROM latest_real_references WHERE reference_by_doc_id <> '' GROUP BY document_id
)
SELECT document_id, doc_type, doc_amount, recorded_filed, coalesce(lots, []) AS lots,
       coalesce(parties, []) AS parties, coalesce(cited_ids, []) AS cited_ids
FROM real_documents
LEFT JOIN lot_lists USING (document_id)
LEFT JOIN party_lists USING (document_id)
LEFT JOIN id_lists USING (document_id)
