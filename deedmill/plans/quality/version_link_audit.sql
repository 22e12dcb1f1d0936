WITH masters(table_name, document_id, master_date) AS (
    SELECT unnest(['real_legals', 'real_parties', 'real_references']), document_id, good_through_date
    FROM real_documents
    UNION ALL
    SELECT unnest(['personal_legals', 'personal_parties', 'personal_references']), document_id,
           good_through_date
    FROM personal_filings
), children(table_name, document_id, child_date) AS (
    SELECT 'real_legals', document_id, good_through_date FROM latest_real_legals
    UNION SELECT 'real_parties', document_id, good_through_date FROM latest_real_parties
    UNION SELECT 'real_references', document_id, good_through_date FROM latest_real_references
    UNION SELECT 'personal_legals', document_id, good_through_date FROM latest_personal_legals
    UNION SELECT 'personal_parties', document_id, good_through_date FROM latest_personal_parties
    UNION SELECT 'personal_references', document_id, good_through_date
          FROM latest_personal_references
)
SELECT table_name, document_id,
       CASE WHEN master_date IS NULL THEN 'orphan'
            WHEN child_date IS NULL AND NOT ends_with(table_name, 'references') THEN 'missing'
            WHEN child_date < master_date THEN 'child_older'
            WHEN child_date > master_date THEN 'child_newer' END AS finding,
       master_date, child_date
FROM masters FULL JOIN children USING (table_name, document_id)
WHERE finding IS NOT NULL
