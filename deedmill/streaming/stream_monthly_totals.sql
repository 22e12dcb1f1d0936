SELECT strftime(recorded_filed, '%Y-%m') AS month, doc_type, count(*) AS documents,
       coalesce(sum(doc_amount) FILTER (doc_amount > 0), 0) AS amount
FROM real_documents GROUP BY ALL
