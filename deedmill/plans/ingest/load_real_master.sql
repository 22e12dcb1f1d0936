WITH newest AS (
    SELECT *, [nullif(f, '') FOR f IN fields] AS given FROM checked_lines
    WHERE file_name = 'real/master.csv' AND dropped IS NULL AND fetched_on = (
        SELECT max(fetched_on) FROM landed_lines WHERE file_name = 'real/master.csv')
)
SELECT fields[1] AS document_id, fields[2] AS record_type, fields[3] AS crfn,
       given[4]::BIGINT AS borough, fields[5] AS doc_type, given[6]::TIMESTAMP AS doc_date,
       given[7]::DOUBLE AS doc_amount, given[8]::TIMESTAMP AS recorded_filed,
       given[9]::TIMESTAMP AS modified_date, given[10]::BIGINT AS reel_year,
       given[11]::BIGINT AS reel_nbr, given[12]::BIGINT AS reel_pg,
       given[13]::DOUBLE AS percent_transferred, given[14]::TIMESTAMP AS good_through_date
FROM newest
WHERE defect IS NULL AND (SELECT count(defect) FROM newest) <= 1
