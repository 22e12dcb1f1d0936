WITH loans AS (
    SELECT *, year(recorded_filed)::INTEGER AS year,
           count(*) OVER (PARTITION BY borough, year(recorded_filed)) AS market
    FROM real_documents WHERE doc_type = 'MTGE'
)
SELECT borough, year,
       (row_number() OVER (PARTITION BY borough, year ORDER BY count(*) DESC, name))::INTEGER
           AS position,
       name, count(*) AS mortgages, coalesce(sum(doc_amount), 0) AS amount, count(*) / market AS share
FROM loans JOIN document_names USING (document_id)
WHERE party_type = 2
GROUP BY borough, year, market, name
QUALIFY position <= 10
