SELECT l.borough, street_name, street_number, count(DISTINCT (block, lot)) AS lots,
       count(DISTINCT document_id) AS documents,
       last(document_id ORDER BY recorded_filed, document_id) AS newest_document_id,
       last(doc_type ORDER BY recorded_filed, document_id) AS newest_doc_type,
       max(recorded_filed) AS newest_recorded
FROM latest_real_legals l JOIN real_documents USING (document_id)
WHERE street_name <> '' AND street_number <> ''
GROUP BY l.borough, street_name, street_number
