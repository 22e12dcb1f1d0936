SELECT a.name AS assignor, b.name AS assignee, recorded_filed
FROM real_documents JOIN document_names a USING (document_id) JOIN document_names b USING (document_id)
WHERE doc_type = 'ASST' AND a.party_type = 1 AND b.party_type = 2 AND a.name <> b.name
