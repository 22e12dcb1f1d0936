WITH placed AS (
    SELECT l.*, doc_type, recorded_filed, grantors, grantees
    FROM real_documents JOIN document_lots l USING (document_id)
    LEFT JOIN name_lists USING (document_id)
), last_of_day AS (
    SELECT * FROM placed WHERE doc_type IN ('DEED', 'DEEDO')
    QUALIFY document_id = max(document_id) OVER (PARTITION BY borough, block, lot, recorded_filed)
)
SELECT m.document_id AS mortgage_id, m.borough, m.block, m.lot, d.document_id AS deed_id,
       d.recorded_filed AS deed_recorded, list_has_any(m.grantors, d.grantees) AS borrower_is_owner
FROM (FROM placed WHERE doc_type = 'MTGE') m
ASOF LEFT JOIN last_of_day d ON m.borough = d.borough AND m.block = d.block AND m.lot = d.lot
                            AND m.recorded_filed >= d.recorded_filed
