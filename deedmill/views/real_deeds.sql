SELECT * FROM real_documents WHERE doc_type IN ('DEED', 'DEEDO')
