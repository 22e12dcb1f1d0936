SELECT DISTINCT document_id, good_through_date,
       good_through_date = max(good_through_date) OVER (PARTITION BY document_id) AS is_current,
       doc_type, doc_amount, recorded_filed, l.borough, block, lot, party_type, name
FROM real_master
LEFT JOIN real_legals l USING (document_id, good_through_date)
LEFT JOIN real_parties USING (document_id, good_through_date)
