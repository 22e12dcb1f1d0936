WITH uses(table_name, column_name, list_name, code, document_id) AS (
    SELECT 'real_master', 'doc_type', 'document_control', doc_type, document_id
    FROM latest_real_master
    UNION ALL
    SELECT 'personal_master', unnest(['doc_type', 'collateral']),
           unnest(['document_control', 'ucc_collateral']), unnest([doc_type, collateral]), document_id
    FROM latest_personal_master
    UNION ALL
    SELECT 'real_legals', 'property_type', 'property_types', property_type, document_id
    FROM latest_real_legals
    UNION ALL
    SELECT 'personal_legals', 'property_type', 'property_types', property_type, document_id
    FROM latest_personal_legals
    UNION ALL
    SELECT 'real_parties', unnest(['state', 'country']), unnest(['states', 'country']),
           unnest([state, country]), document_id
    FROM latest_real_parties
    UNION ALL
    SELECT 'personal_parties', unnest(['state', 'country']), unnest(['states', 'country']),
           unnest([state, country]), document_id
    FROM latest_personal_parties
)
SELECT table_name, column_name, code, count(*) AS row_count, count(DISTINCT document_id) AS documents
FROM uses ANTI JOIN code_lists USING (list_name, code)
WHERE code <> ''
GROUP BY ALL
