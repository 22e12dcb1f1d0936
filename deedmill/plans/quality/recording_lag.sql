WITH lags AS (
    SELECT borough, year(recorded_filed)::INTEGER AS year,
           date_diff('day', doc_date, recorded_filed) AS waited
    FROM real_documents WHERE doc_date IS NOT NULL
)
SELECT borough, year, count(*) AS documents, count(*) FILTER (waited < 0) AS negative_lags,
       quantile_cont(waited, 0.5) FILTER (waited >= 0) AS median_days,
       quantile_cont(waited, 0.9) FILTER (waited >= 0) AS p90_days,
       (max(waited) FILTER (waited >= 0))::INTEGER AS max_days
FROM lags GROUP BY borough, year
