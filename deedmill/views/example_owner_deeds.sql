WITH grantees AS (
    SELECT * FROM real_flat_rows WHERE doc_type IN ('DEED', 'DEEDO') AND party_type = 2
), newest AS (
    SELECT * FROM grantees SEMI JOIN example_lots USING (borough, block, lot)
    ORDER BY recorded_filed DESC, document_id, name, address_1, address_2 LIMIT 1
)
SELECT pl_xcoord AS x, pl_ycoord AS y, borough, block, lot, street_name, street_number,
       strftime(recorded_filed, '%Y-%m-%d %H:%M:%S.%f') AS recorded_filed,
       address_1, address_2, name, doc_amount AS amount
FROM grantees
WHERE name = (SELECT name FROM newest)
   OR address_1 = (SELECT address_1 FROM newest)
   OR address_2 = (SELECT address_2 FROM newest)
