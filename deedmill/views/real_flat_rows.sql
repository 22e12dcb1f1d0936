SELECT m.document_id, m.borough AS recorded_borough, m.doc_type, m.doc_date, m.doc_amount,
       m.recorded_filed, m.good_through_date, kind.description AS doc_type_description,
       l.borough, l.block, l.lot, l.street_number, l.street_name, l.unit,
       usage.description AS property_type_description,
       p.party_type, p.name, p.address_1, p.address_2,
       if(p.party_type BETWEEN 1 AND 3,
          [kind.party1_type, kind.party2_type, kind.party3_type][p.party_type],
          '') AS party_type_string,
       r.reference_by_crfn, r.reference_by_doc_id,
       t.borough AS pl_borough, t.xcoord AS pl_xcoord, t.ycoord AS pl_ycoord,
       t.ownername AS pl_ownername, t.unitsres AS pl_unitsres
FROM latest_real_master m
LEFT JOIN latest_real_legals l USING (document_id)
LEFT JOIN latest_real_parties p USING (document_id)
LEFT JOIN latest_real_references r USING (document_id)
LEFT JOIN tax_lots t ON t.borocode = l.borough AND t.block = l.block AND t.lot = l.lot
LEFT JOIN code_lists kind ON kind.list_name = 'document_control' AND kind.code = m.doc_type
LEFT JOIN code_lists usage ON usage.list_name = 'property_types' AND usage.code = l.property_type
