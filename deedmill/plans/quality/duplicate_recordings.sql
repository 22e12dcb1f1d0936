WITH lot_sets AS (
    SELECT document_id, list_sort(list([borough, block, lot])) AS lots FROM document_lots GROUP BY 1
)
SELECT document_id, recorded_filed,
       first_value(document_id) OVER (alike ORDER BY recorded_filed, document_id) AS original_id,
       count(*) OVER alike AS group_size
FROM real_documents JOIN lot_sets USING (document_id)
WHERE doc_date IS NOT NULL AND doc_amount > 0
WINDOW alike AS (PARTITION BY doc_type, doc_date, doc_amount, lots)
QUALIFY group_size > 1
