WITH mentions AS (
    SELECT document_id, name, true AS is_real FROM latest_real_parties
    UNION ALL SELECT document_id, name, false FROM latest_personal_parties
), keyed AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS uses,
           trim(regexp_replace(translate(replace(name, '.', ''), 'abcdefghijklmnopqrstuvwxyz',
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[ ,]+', ' ', 'g'), ' ') AS name_key
    FROM mentions
)
SELECT name_key, count(DISTINCT name) AS spellings,
       first(name ORDER BY uses DESC, name) AS usual_spelling,
       count(DISTINCT document_id) FILTER (is_real) AS real_documents,
       count(DISTINCT document_id) FILTER (NOT is_real) AS personal_documents
FROM keyed WHERE name_key <> '' GROUP BY name_key
