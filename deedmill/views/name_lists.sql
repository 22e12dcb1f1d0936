SELECT document_id, list(name) FILTER (party_type = 1) AS grantors,
       list(name) FILTER (party_type = 2) AS grantees
FROM document_names GROUP BY document_id
