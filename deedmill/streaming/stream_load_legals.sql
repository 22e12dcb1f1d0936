SELECT fetched_on, line_no, fields[1] AS document_id, fields[2] AS record_type,
       fields[3]::BIGINT AS borough, fields[4]::BIGINT AS block, fields[5]::BIGINT AS lot,
       fields[6] AS easement, fields[7] AS partial_lot, fields[8] AS air_rights,
       fields[9] AS subterranean_rights, fields[10] AS property_type, fields[11] AS street_number,
       fields[12] AS street_name, fields[13] AS unit, fields[14]::TIMESTAMP AS good_through_date
FROM checked_lines WHERE file_name = 'real/legals.csv' AND reason IS NULL
