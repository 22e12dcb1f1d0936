WITH mentions AS (
    SELECT 'real' AS doc_group, name FROM real_parties
    UNION ALL SELECT 'personal', name FROM personal_parties
)
SELECT doc_group, name, count(*) AS estimated_rows
FROM mentions WHERE name <> '' GROUP BY doc_group, name
QUALIFY 200 * count(*) >= sum(count(*)) OVER (PARTITION BY doc_group)
