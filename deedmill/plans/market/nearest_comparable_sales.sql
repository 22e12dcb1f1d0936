WITH placed AS (
    SELECT s.*, xcoord, ycoord FROM single_lot_sales s JOIN distinct_tax_lots USING (borough, block, lot)
), pairs AS (
    SELECT s.document_id, c.document_id AS comparable_id, c.price AS comparable_price,
           sqrt((s.xcoord - c.xcoord) ^ 2 + (s.ycoord - c.ycoord) ^ 2) AS distance_feet
    FROM placed s JOIN placed c ON c.xcoord BETWEEN s.xcoord - 500 AND s.xcoord + 500
    WHERE [s.borough, s.block, s.lot] <> [c.borough, c.block, c.lot]
      AND date_diff('day', c.recorded_filed, s.recorded_filed) BETWEEN 1 AND 365
)
SELECT document_id,
       (row_number() OVER (PARTITION BY document_id ORDER BY distance_feet, comparable_id))::INTEGER
           AS position,
       comparable_id, comparable_price, distance_feet
FROM pairs WHERE distance_feet <= 500
QUALIFY position <= 3
