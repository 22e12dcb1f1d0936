WITH uses AS (
    SELECT *, count(DISTINCT document_id) OVER (PARTITION BY address_1, name) AS own_deeds
    FROM buyer_rows WHERE name <> '' AND address_1 <> ''
)
SELECT address_1, count(DISTINCT name) AS names, count(DISTINCT document_id) AS deeds,
       first(name ORDER BY own_deeds DESC, name) AS top_name,
       min(recorded_filed) AS first_recorded, max(recorded_filed) AS last_recorded
FROM uses GROUP BY address_1 HAVING count(DISTINCT name) > 1
