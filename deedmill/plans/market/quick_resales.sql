WITH whole AS (
    SELECT * FROM single_lot_sales
    WHERE document_id NOT IN (SELECT document_id FROM latest_real_legals WHERE partial_lot = 'P')
)
SELECT document_id AS resale_id, lag(document_id) OVER history AS purchase_id, borough, block, lot,
       date_diff('day', lag(recorded_filed) OVER history, recorded_filed)::INTEGER AS days_held,
       lag(price) OVER history AS bought_for, price AS sold_for, price / bought_for AS price_ratio
FROM whole
WINDOW history AS (PARTITION BY borough, block, lot ORDER BY recorded_filed, document_id)
QUALIFY days_held <= 365
