WITH aged AS (
    SELECT *, dense_rank() OVER (ORDER BY fetched_on DESC) AS age
    FROM landed_lines WHERE regexp_matches(file_name, '^(real|personal)/')
), copies AS (
    SELECT file_name, line_text, count(*) FILTER (age = 2) AS was, count(*) FILTER (age = 1) AS now
    FROM aged WHERE line_no <> 1 AND regexp_matches(line_text, '^[0-9A-Z]') GROUP BY ALL
)
SELECT file_name, split_part(line_text, ',', 1) AS document_id,
       CASE WHEN sum(was) = 0 THEN 'added' WHEN sum(now) = 0 THEN 'removed'
            ELSE 'changed' END AS change,
       sum(greatest(now - was, 0))::BIGINT AS lines_added,
       sum(greatest(was - now, 0))::BIGINT AS lines_removed
FROM copies GROUP BY 1, 2 HAVING lines_added + lines_removed > 0
