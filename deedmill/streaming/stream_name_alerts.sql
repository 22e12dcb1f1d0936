SELECT DISTINCT document_id, good_through_date, party_type, name, recorded_filed, doc_amount
FROM real_parties JOIN real_master USING (document_id, good_through_date)
WHERE contains(name, 'VELMORRA') AND doc_type = 'MTGE'
