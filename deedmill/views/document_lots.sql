SELECT DISTINCT document_id, borough, block, lot FROM latest_real_legals
