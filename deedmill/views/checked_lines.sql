-- Data lines with their fields and the first reason to refuse them. A layout has one letter per
-- field: s text, i whole number, d decimal number, t timestamp; capitals are required.
WITH layouts(file_name, layout) AS (
    VALUES ('real/master.csv', 'sssIstdTtiiidT'), ('personal/master.csv', 'ssiIsdTsststiiisT'),
           ('real/legals.csv', 'ssIIIssssssssT'), ('personal/legals.csv', 'ssIIIssssssssT'),
           ('real/parties.csv', 'ssIsssssssT'), ('personal/parties.csv', 'ssIsssssssT'),
           ('real/references.csv', 'ssssiiiiT'), ('personal/references.csv', 'sssssT'),
           ('real/remarks.csv', 'ssssT'), ('personal/remarks.csv', 'ssssT'),
           ('code/document_control.csv', 'sssssss'), ('code/property_types.csv', 'sss'),
           ('code/ucc_collateral.csv', 'sss'), ('code/states.csv', 'sss'), ('code/country.csv', 'sss')
), parsed AS (
    SELECT *, regexp_extract_all(clean_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
           [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f) FOR f IN raw] AS fields,
           regexp_full_match(clean_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_formed
    FROM export_lines JOIN layouts USING (file_name) WHERE line_no <> 1
)
SELECT fetched_on, file_name, line_no, line_text, clean_text, fields, dropped,
       CASE WHEN NOT well_formed OR len(fields) <> len(layout) THEN 'shape'
            WHEN list_bool_or([f <> '' AND NOT CASE lower(layout[n])
                WHEN 'i' THEN regexp_full_match(f, '-?\d+') AND try_cast(f AS BIGINT) IS NOT NULL
                WHEN 'd' THEN regexp_full_match(f, '-?\d+(\.\d+)?')
                              AND isfinite(try_cast(f AS DOUBLE)) IS TRUE
                WHEN 't' THEN f >= '0001' AND f IS NOT DISTINCT FROM
                              strftime(try_cast(f AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                ELSE true END FOR f, n IN fields]) THEN 'type'
            WHEN list_bool_or([f = '' AND layout[n] IN ('I', 'T') FOR f, n IN fields])
            THEN 'required' END AS defect,
       coalesce(dropped, defect) AS reason
FROM parsed
