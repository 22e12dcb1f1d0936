WITH medians AS (
    SELECT zipcode, year(recorded_filed)::INTEGER AS year, count(*) AS sale_count,
           median(price / bldgarea) AS median_price
    FROM single_lot_sales JOIN distinct_tax_lots USING (borough, block, lot)
    WHERE zipcode IS NOT NULL AND bldgarea > 0 GROUP BY ALL
)
SELECT m.*, m.median_price / earlier.median_price AS ratio_to_previous
FROM medians m LEFT JOIN medians earlier ON earlier.zipcode = m.zipcode AND earlier.year = m.year - 1
