WITH given AS (SELECT * FROM latest_real_references SEMI JOIN real_documents USING (document_id))
SELECT r.document_id AS citing, d.document_id AS cited
FROM given r JOIN real_documents d ON reference_by_doc_id = d.document_id
UNION
SELECT r.document_id, d.document_id
FROM given r JOIN real_documents d ON reference_by_crfn = crfn AND crfn <> ''
UNION
SELECT r.document_id, d.document_id
FROM given r JOIN real_documents d
  ON reference_by_reel_year = reel_year AND reference_by_reel_borough = borough
 AND reference_by_reel_nbr = reel_nbr AND reference_by_reel_page = reel_pg
WHERE reel_year > 0 AND borough > 0 AND reel_nbr > 0 AND reel_pg > 0
