WITH followed AS (
    SELECT m.document_id, m.recorded_filed, m.doc_amount,
           min(later.recorded_filed) FILTER (later.doc_type = 'SATF') AS satisfied_on,
           count(*) FILTER (later.doc_type = 'ASST') AS assignments,
           last(citing ORDER BY later.recorded_filed, citing) FILTER (later.doc_type = 'ASST')
               AS assigned_by
    FROM real_documents m
    LEFT JOIN real_citations ON cited = m.document_id
    LEFT JOIN real_documents later ON later.document_id = citing
    WHERE m.doc_type = 'MTGE'
    GROUP BY m.document_id, m.recorded_filed, m.doc_amount
)
SELECT * EXCLUDE (assigned_by),
       (SELECT min(name) FROM document_names n
        WHERE party_type = 2 AND n.document_id = coalesce(assigned_by, f.document_id)) AS holder
FROM followed f
