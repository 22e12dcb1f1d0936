WITH classed AS (
    SELECT coalesce(class_code_description, 'UNKNOWN') AS doc_class, borough,
           year(recorded_filed)::INTEGER AS year, doc_amount
    FROM real_documents LEFT JOIN code_lists ON list_name = 'document_control' AND code = doc_type
)
SELECT (3 - grouping(doc_class) - grouping(borough) - grouping(year))::INTEGER AS level,
       doc_class, borough, year, count(*) AS documents,
       coalesce(sum(doc_amount) FILTER (doc_amount > 0), 0) AS amount
FROM classed GROUP BY ROLLUP (doc_class, borough, year)
