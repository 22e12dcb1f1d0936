SELECT document_id,
       (SELECT count(*) FROM latest_real_master t WHERE t.document_id = d.document_id) AS master_rows,
       (SELECT count(*) FROM latest_real_legals t WHERE t.document_id = d.document_id) AS legal_rows,
       (SELECT count(*) FROM latest_real_parties t WHERE t.document_id = d.document_id) AS party_rows,
       (SELECT count(*) FROM latest_real_references t WHERE t.document_id = d.document_id)
           AS reference_rows,
       (SELECT count(*) FROM real_flat_rows t WHERE t.document_id = d.document_id) AS flat_rows
FROM real_documents d
