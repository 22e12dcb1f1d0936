WITH RECURSIVE links AS (
    SELECT citing AS document_id, cited AS other FROM real_citations
    UNION SELECT cited, citing FROM real_citations
), reach AS (
    SELECT document_id, document_id AS reached FROM real_documents
    UNION
    SELECT other, reached FROM reach JOIN links USING (document_id) WHERE reached < other
), members AS (
    SELECT document_id, min(reached) AS family_id FROM reach GROUP BY document_id
)
SELECT document_id, family_id, count(*) OVER kin AS family_size,
       min(recorded_filed) OVER kin AS first_recorded, max(recorded_filed) OVER kin AS last_recorded
FROM members JOIN real_documents USING (document_id)
WINDOW kin AS (PARTITION BY family_id)
