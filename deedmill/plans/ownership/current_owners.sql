SELECT borough, block, lot, document_id, recorded_filed, doc_amount, list_sort(list(name)) AS owners
FROM lot_owners GROUP BY ALL
