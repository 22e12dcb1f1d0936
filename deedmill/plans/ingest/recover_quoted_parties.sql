SELECT file_name, line_no, fields[1] AS document_id, fields[2] AS record_type,
       fields[3]::BIGINT AS party_type, fields[4] AS name, fields[5] AS address_1,
       fields[6] AS address_2, fields[7] AS country, fields[8] AS city, fields[9] AS state,
       fields[10] AS zip, fields[11]::TIMESTAMP AS good_through_date
FROM checked_lines j
WHERE file_name IN ('real/parties.csv', 'personal/parties.csv')
  AND fetched_on = (SELECT max(fetched_on) FROM landed_lines l WHERE l.file_name = j.file_name)
  AND dropped = 'doubled_quote' AND regexp_matches(clean_text, '^[0-9A-Z]') AND defect IS NULL
