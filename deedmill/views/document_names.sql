SELECT DISTINCT document_id, party_type, name FROM latest_real_parties WHERE name <> ''
