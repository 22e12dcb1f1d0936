WITH RECURSIVE reach AS (
    SELECT name, name AS reached FROM buyer_rows WHERE name <> ''
    UNION
    SELECT other, reached FROM reach JOIN name_links USING (name) WHERE reached < other
), members AS (
    SELECT name, min(reached) AS network FROM reach GROUP BY name
), sizes AS (
    SELECT network, count(DISTINCT name) AS network_names,
           count(DISTINCT document_id) AS network_deeds
    FROM members JOIN buyer_rows USING (name) GROUP BY network
)
SELECT * FROM members JOIN sizes USING (network)
