WITH lines AS (
    SELECT DISTINCT doc_group, document_id, good_through_date, remark_line_nbr,
           nullif(remark_text_line, '') AS line,
           try_cast(regexp_extract(remark_line_nbr, '^\d{1,9}$') AS INTEGER) AS number
    FROM doc_remarks
    QUALIFY good_through_date = max(good_through_date) OVER (PARTITION BY doc_group, document_id)
)
SELECT doc_group, document_id, good_through_date, count(line) AS line_count,
       string_agg(line, ' ' ORDER BY number NULLS LAST, remark_line_nbr, line) AS remarks
FROM lines GROUP BY doc_group, document_id, good_through_date
