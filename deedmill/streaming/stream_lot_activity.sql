WITH happenings AS (
    SELECT DISTINCT l.borough, block, lot, document_id, recorded_filed
    FROM real_legals l JOIN real_documents USING (document_id)
), gaps AS (
    SELECT *, date_diff('day', lag(recorded_filed) OVER history, recorded_filed) AS gap
    FROM happenings WINDOW history AS (PARTITION BY borough, block, lot ORDER BY recorded_filed)
), bursts AS (
    SELECT *, count(*) FILTER (gap > 30)
              OVER (PARTITION BY borough, block, lot ORDER BY recorded_filed) AS burst
    FROM gaps
)
SELECT borough, block, lot, min(recorded_filed) AS first_recorded,
       max(recorded_filed) AS last_recorded, count(*) AS documents
FROM bursts GROUP BY borough, block, lot, burst
