WITH master AS (
    SELECT DISTINCT * FROM real_master WHERE good_through_date <= '2013-06-30'
    QUALIFY rank() OVER (PARTITION BY document_id ORDER BY good_through_date DESC) = 1
), legals AS (
    SELECT DISTINCT document_id, borough, block, lot FROM real_legals
    WHERE good_through_date <= '2013-06-30'
    QUALIFY rank() OVER (PARTITION BY document_id ORDER BY good_through_date DESC) = 1
), parties AS (
    SELECT DISTINCT document_id, name FROM real_parties WHERE good_through_date <= '2013-06-30'
    QUALIFY rank() OVER (PARTITION BY document_id ORDER BY good_through_date DESC) = 1
), revised AS (
    SELECT document_id FROM real_master WHERE good_through_date > '2013-06-30'
    UNION SELECT document_id FROM real_legals WHERE good_through_date > '2013-06-30'
    UNION SELECT document_id FROM real_parties WHERE good_through_date > '2013-06-30'
)
SELECT document_id, good_through_date, doc_type, doc_amount,
       (SELECT count(*) FROM legals l WHERE l.document_id = m.document_id) AS lots,
       (SELECT count(*) FROM parties p WHERE p.document_id = m.document_id AND name <> '') AS names,
       document_id IN (SELECT document_id FROM revised) AS revised_later
FROM master m
