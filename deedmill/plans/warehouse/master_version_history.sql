SELECT document_id, (row_number() OVER versions)::INTEGER AS version_no,
       good_through_date AS valid_from, lead(good_through_date) OVER versions AS valid_to,
       valid_to IS NULL AS is_current, doc_type, doc_amount, recorded_filed
FROM (SELECT DISTINCT * FROM real_master)
WINDOW versions AS (PARTITION BY document_id ORDER BY good_through_date)
