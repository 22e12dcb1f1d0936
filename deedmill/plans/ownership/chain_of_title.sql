SELECT l.borough, block, lot, document_id, recorded_filed, row_number() OVER history AS position,
       lag(document_id) OVER history AS previous_id,
       date_diff('day', lag(recorded_filed) OVER history, recorded_filed)::INTEGER AS days_held,
       CASE WHEN previous_id IS NULL THEN 'first'
            WHEN grantors IS NULL OR lag(grantees) OVER history IS NULL THEN 'unknown'
            WHEN list_has_any(grantors, lag(grantees) OVER history) THEN 'linked'
            ELSE 'broken' END AS link
FROM real_deeds JOIN document_lots l USING (document_id) LEFT JOIN name_lists USING (document_id)
WINDOW history AS (PARTITION BY l.borough, block, lot ORDER BY recorded_filed, document_id)
