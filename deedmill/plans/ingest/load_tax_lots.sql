-- The layout has one letter per field: s text, i whole number, d decimal number.
WITH data AS (
    SELECT fields, [nullif(f, '') FOR f IN fields] AS given,
           'siiidiiiisissssssssssssssiissiiiiiiiiiiiidiiddsdsisiiddddisiissddddidiiiisssisdsisidd'
               AS layout
    FROM tax_roll_lines WHERE starts_with(file_name, 'tax_lots/13v1_') AND line_no <> 1
), bad AS (
    SELECT * FROM data
    WHERE fields IS NULL OR len(fields) <> 85 OR fields[2] = '' OR fields[3] = ''
       OR list_bool_or([f <> '' AND NOT CASE layout[n]
              WHEN 'i' THEN regexp_full_match(f, '-?\d+') AND try_cast(f AS BIGINT) IS NOT NULL
              WHEN 'd' THEN regexp_full_match(f, '-?\d+(\.\d+)?')
              ELSE true END FOR f, n IN fields])
)
SELECT fields[1] AS borough, try_cast(given[2] AS BIGINT) AS block,
       try_cast(given[3] AS BIGINT) AS lot, try_cast(given[9] AS BIGINT) AS zipcode,
       fields[12] AS address, fields[29] AS ownername, try_cast(given[30] AS BIGINT) AS lotarea,
       try_cast(given[43] AS BIGINT) AS unitsres, fields[47] AS bldgfront,
       try_cast(given[55] AS DOUBLE) AS assesstot, try_cast(given[68] AS BIGINT) AS borocode,
       try_cast(given[69] AS DOUBLE) AS bbl, try_cast(given[72] AS BIGINT) AS xcoord,
       try_cast(given[73] AS BIGINT) AS ycoord, fields[80] AS appdate,
       try_cast(given[85] AS DOUBLE) AS shape_area
FROM data WHERE NOT EXISTS (FROM bad)
