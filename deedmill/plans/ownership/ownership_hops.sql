WITH RECURSIVE starts AS (
    SELECT DISTINCT name
    FROM buyer_rows JOIN document_lots USING (document_id)
    JOIN example_lots USING (borough, block, lot)
    WHERE name <> ''
    QUALIFY rank() OVER (ORDER BY recorded_filed DESC, document_id) = 1
), reach(name, hops) USING KEY (name) AS (
    SELECT name, 0 FROM starts
    UNION ALL
    SELECT DISTINCT other, hops + 1 FROM reach JOIN name_links USING (name)
    WHERE other NOT IN (SELECT name FROM recurring.reach)
)
SELECT name, hops, count(DISTINCT document_id) AS deeds
FROM reach JOIN buyer_rows USING (name) GROUP BY ALL
