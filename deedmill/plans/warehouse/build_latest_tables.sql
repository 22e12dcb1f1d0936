WITH sources(source, document_id, good_through_date) AS (
    SELECT 'real_master', document_id, good_through_date FROM real_master
    UNION ALL SELECT 'real_legals', document_id, good_through_date FROM real_legals
    UNION ALL SELECT 'real_parties', document_id, good_through_date FROM real_parties
    UNION ALL SELECT 'real_references', document_id, good_through_date FROM real_references
    UNION ALL SELECT 'personal_master', document_id, good_through_date FROM personal_master
    UNION ALL SELECT 'personal_legals', document_id, good_through_date FROM personal_legals
    UNION ALL SELECT 'personal_parties', document_id, good_through_date FROM personal_parties
    UNION ALL SELECT 'personal_references', document_id, good_through_date FROM personal_references
    UNION ALL SELECT doc_group || '_remarks', document_id, good_through_date FROM doc_remarks
), marked AS (
    SELECT *, rank() OVER (PARTITION BY source, document_id ORDER BY good_through_date DESC) AS age
    FROM sources
)
SELECT 'latest_' || source AS table_name, document_id, max(good_through_date) AS good_through_date,
       count(*) FILTER (age = 1) AS rows_kept, count(*) FILTER (age > 1) AS rows_superseded
FROM marked GROUP BY source, document_id
