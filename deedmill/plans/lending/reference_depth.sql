WITH RECURSIVE links AS (
    SELECT * FROM real_citations WHERE citing <> cited
), traced(document_id, original_id, depth) USING KEY (document_id) AS (
    SELECT document_id, document_id, 0 FROM real_documents
    WHERE document_id NOT IN (SELECT citing FROM links)
    UNION ALL
    SELECT citing, min(original_id), min(depth) + 1 FROM traced JOIN links ON cited = document_id
    WHERE citing NOT IN (SELECT document_id FROM recurring.traced) GROUP BY citing
)
SELECT document_id, original_id, depth FROM real_documents LEFT JOIN traced USING (document_id)
