WITH catalogs AS (
    SELECT fetched_on, string_agg(line_text, chr(10) ORDER BY line_no) AS body
    FROM landed_lines WHERE file_name = 'data.json' GROUP BY fetched_on
)
SELECT fetched_on,
       [json_extract_string(item, '$.modified')
        FOR item IN json_extract(if(json_valid(body), body, '[]'), '$[*]')
        IF json_extract_string(item, '$.identifier') = 'dctl-0001'][1] AS catalog_modified
FROM catalogs
