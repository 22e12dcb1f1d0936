WITH origins AS (
    SELECT document_id, year(recorded_filed)::INTEGER AS year, coalesce(country, '') AS country,
           coalesce(state, '') AS state,
           count(DISTINCT document_id) OVER (PARTITION BY year(recorded_filed)) AS all_deeds
    FROM buyer_rows
)
SELECT year, country, state, c.description AS country_name, s.description AS state_name,
       count(DISTINCT document_id) AS deeds, count(DISTINCT document_id) / min(all_deeds) AS share
FROM origins
LEFT JOIN code_lists c ON c.list_name = 'country' AND c.code = country
LEFT JOIN code_lists s ON s.list_name = 'states' AND s.code = state
GROUP BY ALL
