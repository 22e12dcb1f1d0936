WITH filed AS (
    SELECT document_id, doc_amount, year(recorded_filed)::INTEGER AS year,
           coalesce(collateral, '') AS collateral
    FROM personal_filings
), totals AS (
    SELECT year, collateral, count(*) AS filings, coalesce(sum(doc_amount), 0) AS amount
    FROM filed GROUP BY ALL
), involved AS (
    SELECT year, collateral, count(DISTINCT (borough, block, lot)) FILTER (lot IS NOT NULL) AS lots,
           count(DISTINCT name) FILTER (party_type = 1 AND name <> '') AS debtors
    FROM filed LEFT JOIN latest_personal_legals USING (document_id)
    LEFT JOIN latest_personal_parties USING (document_id)
    GROUP BY ALL
)
SELECT year, collateral, description AS collateral_description, filings, amount, lots, debtors
FROM totals JOIN involved USING (year, collateral)
LEFT JOIN code_lists ON list_name = 'ucc_collateral' AND code = collateral
