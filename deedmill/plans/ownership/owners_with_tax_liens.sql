WITH debts AS (
    SELECT DISTINCT document_id, name, recorded_filed, doc_amount
    FROM personal_filings JOIN latest_personal_parties USING (document_id)
    WHERE doc_type = 'TAXL' AND party_type = 1
)
SELECT borough, block, lot, name, count(*) AS liens,
       count(*) FILTER (d.recorded_filed >= o.recorded_filed) AS liens_since_purchase,
       coalesce(sum(d.doc_amount), 0) AS lien_amount
FROM lot_owners o JOIN debts d USING (name)
GROUP BY ALL
