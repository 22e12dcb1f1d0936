SELECT document_id, doc_type, doc_date, doc_amount, recorded_filed, borough, block, lot,
       property_type_description, street_number, street_name, unit, party_type_string, name,
       reference_by_doc_id, pl_ownername
FROM real_flat_rows
WHERE starts_with(street_name, 'VAN BUREN') AND street_number = '60'
ORDER BY doc_date DESC NULLS LAST
