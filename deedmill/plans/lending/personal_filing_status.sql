WITH links AS (
    SELECT r.document_id AS citing, f.document_id AS cited
    FROM latest_personal_references r JOIN personal_filings f ON reference_by_doc_id = f.document_id
    UNION
    SELECT r.document_id, f.document_id
    FROM latest_personal_references r JOIN personal_filings f ON reference_by_crfn = crfn::VARCHAR
    UNION
    SELECT r.document_id, f.document_id
    FROM latest_personal_references r JOIN personal_filings f ON reference_by_file_nbr = file_number
    WHERE file_number <> ''
)
SELECT f.document_id, f.doc_type, f.recorded_filed,
       count(*) FILTER (later.doc_type = 'FINC') AS continuations,
       count(*) FILTER (later.doc_type = 'FINA') AS amendments,
       min(later.recorded_filed) FILTER (later.doc_type IN ('FINT', 'TAXR')) AS ended_on,
       if(ended_on IS NULL, 'open', 'ended') AS status
FROM personal_filings f
LEFT JOIN links ON cited = f.document_id
LEFT JOIN personal_filings later ON later.document_id = citing
WHERE f.doc_type IN ('FINS', 'TAXL')
GROUP BY f.document_id, f.doc_type, f.recorded_filed
