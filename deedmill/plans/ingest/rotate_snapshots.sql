WITH records AS (
    SELECT * FROM export_lines WHERE NOT starts_with(file_name, 'code/')
), published AS (
    SELECT catalog_modified AS data_date, min(fetched_on) AS fetched_on
    FROM catalog_dates SEMI JOIN records USING (fetched_on)
    WHERE catalog_modified IS NOT NULL GROUP BY catalog_modified
), suffixes AS (
    SELECT *, if(fetched_on = max(fetched_on) OVER (), '', '_' || data_date) AS suffix FROM published
)
SELECT split_part(file_name, '/', 1) || suffix AS folder,
       regexp_extract(file_name, '/(.*)\.csv', 1) AS base, data_date, count(*) AS line_count
FROM records JOIN suffixes USING (fetched_on)
WHERE dropped IS NULL
GROUP BY ALL
