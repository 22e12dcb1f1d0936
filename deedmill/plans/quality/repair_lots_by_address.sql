WITH addresses AS (
    SELECT document_id, borough, block, lot, street_number || ' ' || street_name AS address
    FROM latest_real_legals ANTI JOIN distinct_tax_lots USING (borough, block, lot)
    WHERE street_number <> '' AND street_name <> ''
    UNION ALL
    SELECT NULL, borough, block, lot, address FROM distinct_tax_lots WHERE address IS NOT NULL
), worded AS (
    SELECT *, [word FOR word IN string_split(translate(
        address, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' ') IF word <> ''] AS words
    FROM addresses
), keyed AS (
    SELECT DISTINCT document_id, borough, block, lot, coalesce(array_to_string(
        [CASE WHEN n = len(words) AND word = 'ST' THEN 'STREET'
              WHEN n = len(words) AND word = 'AVE' THEN 'AVENUE' ELSE word END
         FOR word, n IN words], ' '), '') AS address_key
    FROM worded
)
SELECT stray.document_id, stray.borough, stray.block, stray.lot, stray.address_key,
       count(known.lot) AS candidates, if(count(known.lot) = 1, min(known.block), NULL) AS matched_block,
       if(count(known.lot) = 1, min(known.lot), NULL) AS matched_lot
FROM (FROM keyed WHERE document_id IS NOT NULL) stray
LEFT JOIN (FROM keyed WHERE document_id IS NULL) known USING (borough, address_key)
GROUP BY ALL
