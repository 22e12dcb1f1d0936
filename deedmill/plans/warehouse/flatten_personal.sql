SELECT m.document_id, m.borough AS recorded_borough, kind.description AS doc_type_description,
       pledge.description AS collateral_description, m.good_through_date,
       l.borough, l.block, l.lot, usage.description AS property_type_description, p.party_type,
       if(p.party_type BETWEEN 1 AND 3,
          [kind.party1_type, kind.party2_type, kind.party3_type][p.party_type],
          '') AS party_type_string,
       p.name, r.reference_by_crfn, r.reference_by_file_nbr,
       t.borough AS pl_borough, t.xcoord AS pl_xcoord
FROM latest_personal_master m
LEFT JOIN latest_personal_legals l USING (document_id)
LEFT JOIN latest_personal_parties p USING (document_id)
LEFT JOIN latest_personal_references r USING (document_id)
LEFT JOIN tax_lots t ON t.borocode = l.borough AND t.block = l.block AND t.lot = l.lot
LEFT JOIN code_lists kind ON kind.list_name = 'document_control' AND kind.code = m.doc_type
LEFT JOIN code_lists pledge ON pledge.list_name = 'ucc_collateral' AND pledge.code = m.collateral
LEFT JOIN code_lists usage ON usage.list_name = 'property_types' AND usage.code = l.property_type
