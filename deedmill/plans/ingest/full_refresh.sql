WITH kept AS (
    SELECT *, replace(replace(file_name, '.csv', ''), '/', '_') AS source FROM checked_lines
    WHERE fetched_on = (SELECT max(fetched_on) FROM export_lines) AND dropped IS NULL
    QUALIFY count(defect) OVER (PARTITION BY file_name) <= 1
), loaded AS (
    SELECT source, split_part(source, '_', 1) AS doc_group, fields,
           if(doc_group = 'code', NULL, fields[1]) AS document_id
    FROM kept WHERE defect IS NULL
), latest AS (
    SELECT * FROM loaded WHERE doc_group <> 'code'
    QUALIFY fields[-1] = max(fields[-1]) OVER (PARTITION BY source, document_id)
), flat AS (
    SELECT m.doc_group || '_flat' AS source, m.document_id
    FROM (SELECT *, if(doc_group = 'personal', fields[8], NULL) AS collateral
          FROM latest WHERE ends_with(source, 'master')) m
    LEFT JOIN (FROM latest WHERE ends_with(source, 'legals')) l USING (doc_group, document_id)
    LEFT JOIN (FROM latest WHERE ends_with(source, 'parties')) USING (doc_group, document_id)
    LEFT JOIN (FROM latest WHERE ends_with(source, 'references')) USING (doc_group, document_id)
    LEFT JOIN tax_lots t ON t.borocode = l.fields[3]::BIGINT AND t.block = l.fields[4]::BIGINT
                        AND t.lot = l.fields[5]::BIGINT
    LEFT JOIN loaded a ON a.source = 'code_document_control' AND a.fields[2] = m.fields[5]
    LEFT JOIN loaded b ON b.source = 'code_property_types' AND b.fields[2] = l.fields[10]
    LEFT JOIN loaded c ON c.source = 'code_ucc_collateral' AND c.fields[2] = m.collateral
), stored AS (
    SELECT source, document_id FROM loaded
    UNION ALL SELECT 'latest_' || source, document_id FROM latest
    UNION ALL SELECT source, document_id FROM flat
), versioned AS (
    SELECT unnest(['real_' || base, 'personal_' || base]) AS name
    FROM unnest(['master', 'legals', 'parties', 'references', 'remarks']) bases(base)
), expected(table_name, layer) AS (
    SELECT name, 'loaded' FROM versioned
    UNION ALL SELECT 'latest_' || name, 'latest' FROM versioned
    UNION ALL SELECT unnest(['real_flat', 'personal_flat']), 'flat'
    UNION ALL SELECT 'code_' || unnest(
        ['document_control', 'property_types', 'ucc_collateral', 'states', 'country']), 'loaded'
)
SELECT table_name, layer, count(source) AS row_count,
       if(starts_with(table_name, 'code_'), NULL, count(DISTINCT document_id)) AS documents
FROM expected LEFT JOIN stored ON source = table_name
WHERE EXISTS (FROM catalog_dates WHERE catalog_modified IS NOT NULL
                                   AND fetched_on = (SELECT max(fetched_on) FROM export_lines))
GROUP BY table_name, layer
