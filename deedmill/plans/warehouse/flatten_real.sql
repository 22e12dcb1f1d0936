SELECT document_id, recorded_borough, doc_type_description, doc_amount, good_through_date,
       borough, block, lot, property_type_description, party_type, party_type_string, name,
       reference_by_crfn, reference_by_doc_id, pl_borough, pl_xcoord
FROM real_flat_rows
