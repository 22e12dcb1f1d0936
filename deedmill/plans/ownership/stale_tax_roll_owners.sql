WITH compared AS (
    SELECT borough, block, lot, ownername, document_id, recorded_filed, name,
           [trim(regexp_replace(translate(replace(spelling, '.', ''), 'abcdefghijklmnopqrstuvwxyz',
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[ ,]+', ' ', 'g'), ' ')
            FOR spelling IN [name, ownername]] AS folded
    FROM lot_owners JOIN distinct_tax_lots USING (borough, block, lot)
    WHERE ownername <> ''
)
SELECT borough, block, lot, ownername AS roll_owner, document_id, recorded_filed,
       min(name) AS deed_owner
FROM compared GROUP BY ALL HAVING bool_and(folded[1] <> folded[2])
