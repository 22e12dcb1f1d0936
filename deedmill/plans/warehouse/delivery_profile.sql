WITH delivered(table_name, document_id, good_through_date) AS (
    SELECT 'real_master', document_id, good_through_date FROM real_master
    UNION ALL SELECT 'real_legals', document_id, good_through_date FROM real_legals
    UNION ALL SELECT 'real_parties', document_id, good_through_date FROM real_parties
    UNION ALL SELECT 'real_references', document_id, good_through_date FROM real_references
    UNION ALL SELECT 'personal_master', document_id, good_through_date FROM personal_master
    UNION ALL SELECT 'personal_legals', document_id, good_through_date FROM personal_legals
    UNION ALL SELECT 'personal_parties', document_id, good_through_date FROM personal_parties
    UNION ALL SELECT 'personal_references', document_id, good_through_date FROM personal_references
    UNION ALL SELECT doc_group || '_remarks', document_id, good_through_date FROM doc_remarks
), numbered AS (
    SELECT *, rank() OVER (PARTITION BY table_name, document_id ORDER BY good_through_date) AS nth
    FROM delivered
), expected AS (
    SELECT doc_group || '_' || base AS table_name, good_through_date
    FROM (SELECT DISTINCT good_through_date FROM delivered),
         unnest(['real', 'personal']) g(doc_group),
         unnest(['master', 'legals', 'parties', 'references', 'remarks']) b(base)
)
SELECT table_name, good_through_date, count(nth) AS row_count,
       count(DISTINCT document_id) FILTER (nth = 1) AS new_documents,
       count(DISTINCT document_id) FILTER (nth > 1) AS redelivered_documents
FROM expected LEFT JOIN numbered USING (table_name, good_through_date) GROUP BY ALL
