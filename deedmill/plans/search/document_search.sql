SELECT * FROM example_name_documents
