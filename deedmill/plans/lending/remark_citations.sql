WITH lines AS (
    SELECT * FROM doc_remarks WHERE doc_group = 'real'
    QUALIFY good_through_date = max(good_through_date) OVER (PARTITION BY document_id)
), numbers AS (
    SELECT DISTINCT document_id, unnest(regexp_extract_all(remark_text_line, '\d+')) AS crfn FROM lines
), mentions AS (
    SELECT n.document_id, crfn, count(d.document_id) AS candidates,
           if(count(d.document_id) = 1, min(d.document_id), NULL) AS target_id
    FROM numbers n LEFT JOIN real_documents d USING (crfn)
    WHERE length(crfn) = 13 GROUP BY n.document_id, crfn
)
SELECT *, EXISTS (
    FROM latest_real_references r WHERE r.document_id = m.document_id
    AND (reference_by_crfn = crfn OR reference_by_doc_id = target_id)) AS in_references
FROM mentions m
