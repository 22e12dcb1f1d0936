WITH purchases AS (
    SELECT *, row_number() OVER (ORDER BY document_id, name, address_1, address_2) AS serial
    FROM (SELECT DISTINCT document_id, recorded_filed, name, address_1, address_2 FROM buyer_rows)
), newest AS (
    SELECT * FROM purchases JOIN document_lots USING (document_id)
    QUALIFY row_number() OVER (
        PARTITION BY borough, block, lot ORDER BY recorded_filed DESC, serial) = 1
), traits AS (
    SELECT serial, unnest([1, 2, 3]) AS kind, unnest([name, address_1, address_2]) AS trait
    FROM purchases
), matches AS (
    SELECT a.serial, kind, b.serial AS other
    FROM traits a JOIN traits b USING (kind, trait)
    WHERE trait <> '' AND a.serial IN (SELECT serial FROM newest)
)
SELECT borough, block, lot, document_id, name, count(*) FILTER (kind = 1) AS by_name,
       count(*) FILTER (kind = 2) AS by_address_1, count(*) FILTER (kind = 3) AS by_address_2,
       count(DISTINCT other) AS linked
FROM newest LEFT JOIN matches USING (serial)
GROUP BY ALL
