WITH charges AS (
    SELECT l.*, recorded_filed, if(doc_amount > 0, doc_amount, 0) AS amount,
           count(*) OVER (PARTITION BY document_id) AS lots
    FROM real_documents JOIN document_lots l USING (document_id)
    WHERE doc_type = 'MTGE' AND document_id NOT IN (
        SELECT cited FROM real_citations JOIN real_documents ON document_id = citing
        WHERE doc_type = 'SATF')
)
SELECT borough, block, lot, count(*) AS open_mortgages, sum(amount) AS secured,
       sum(amount / lots) AS apportioned, min(recorded_filed) AS oldest_recorded,
       block = 0 OR lot = 0 AS is_unknown_lot
FROM charges GROUP BY ALL
