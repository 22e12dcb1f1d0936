WITH tried AS (
    SELECT r.*,
           (SELECT list(document_id) FROM real_documents d
            WHERE d.document_id = reference_by_doc_id) AS by_id,
           (SELECT list(document_id) FROM real_documents
            WHERE crfn = reference_by_crfn AND crfn <> '') AS by_crfn,
           (SELECT list(document_id) FROM real_documents
            WHERE reel_year = reference_by_reel_year AND borough = reference_by_reel_borough
              AND reel_nbr = reference_by_reel_nbr AND reel_pg = reference_by_reel_page
              AND least(reel_year, borough, reel_nbr, reel_pg) > 0) AS by_reel
    FROM (SELECT DISTINCT * EXCLUDE (record_type, good_through_date) FROM latest_real_references) r
)
SELECT * EXCLUDE (by_id, by_crfn, by_reel),
       CASE WHEN by_id IS NOT NULL THEN 'doc_id' WHEN by_crfn IS NOT NULL THEN 'crfn'
            WHEN by_reel IS NOT NULL THEN 'reel' ELSE 'unresolved' END AS method,
       len(coalesce(by_id, by_crfn, by_reel, [])) AS candidates,
       if(candidates = 1, coalesce(by_id, by_crfn, by_reel)[1], NULL) AS target_id
FROM tried
