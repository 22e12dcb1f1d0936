WITH entries AS (
    SELECT l.borough, block, lot, 'real' AS doc_group, document_id, doc_type, recorded_filed
    FROM real_documents JOIN latest_real_legals l USING (document_id)
    UNION
    SELECT l.borough, block, lot, 'personal', document_id, doc_type, recorded_filed
    FROM personal_filings JOIN latest_personal_legals l USING (document_id)
)
SELECT borough, block, lot, doc_group, document_id, doc_type, description AS doc_type_description,
       recorded_filed, row_number() OVER history AS position,
       date_diff('day', lag(recorded_filed) OVER history, recorded_filed)::INTEGER
           AS days_since_previous
FROM entries LEFT JOIN code_lists ON list_name = 'document_control' AND code = doc_type
WINDOW history AS (PARTITION BY borough, block, lot ORDER BY recorded_filed, doc_group, document_id)
