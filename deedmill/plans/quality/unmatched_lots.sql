WITH mentions AS (
    SELECT borough, block, lot, document_id, true AS is_real FROM latest_real_legals
    UNION SELECT borough, block, lot, document_id, false FROM latest_personal_legals
)
SELECT borough, block, lot, if(borocode IS NULL, 'no_tax_lot', 'no_coordinates') AS reason,
       count(*) FILTER (is_real) AS real_documents,
       count(*) FILTER (NOT is_real) AS personal_documents
FROM mentions LEFT JOIN distinct_tax_lots USING (borough, block, lot)
WHERE xcoord IS NULL OR ycoord IS NULL
GROUP BY ALL
