WITH placed AS (
    SELECT document_id, doc_type, l.borough, block, lot, xcoord, ycoord,
           unnest([1000, 4000, 16000]) AS cell_size
    FROM document_lots l JOIN distinct_tax_lots USING (borough, block, lot)
    JOIN real_documents USING (document_id)
    WHERE doc_type IN ('DEED', 'DEEDO', 'MTGE') AND xcoord IS NOT NULL AND ycoord IS NOT NULL
)
SELECT cell_size, floor(xcoord / cell_size)::BIGINT AS cell_x,
       floor(ycoord / cell_size)::BIGINT AS cell_y, count(DISTINCT (borough, block, lot)) AS lots,
       count(DISTINCT document_id) FILTER (doc_type <> 'MTGE') AS deeds,
       count(DISTINCT document_id) FILTER (doc_type = 'MTGE') AS mortgages
FROM placed GROUP BY ALL
