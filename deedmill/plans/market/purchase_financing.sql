WITH loans AS (
    SELECT l.*, recorded_filed, doc_amount
    FROM real_documents JOIN document_lots l USING (document_id) WHERE doc_type = 'MTGE'
)
SELECT s.document_id, s.borough, s.block, s.lot, price, count(m.document_id) AS mortgages,
       coalesce(sum(doc_amount), 0) AS financed, financed / price AS loan_to_price,
       mortgages = 0 AS is_cash
FROM single_lot_sales s
LEFT JOIN loans m ON m.borough = s.borough AND m.block = s.block AND m.lot = s.lot
                 AND date_diff('day', s.recorded_filed, m.recorded_filed) BETWEEN 0 AND 60
GROUP BY s.document_id, s.borough, s.block, s.lot, price
