SELECT * FROM real_documents
