WITH versions AS (
    SELECT document_id, good_through_date,
           coalesce(list(DISTINCT struct_pack(party_type, name)) FILTER (name <> ''), []) AS now
    FROM real_parties GROUP BY document_id, good_through_date
), steps AS (
    SELECT *, lag(good_through_date) OVER history AS previous_date, lag(now) OVER history AS was
    FROM versions WINDOW history AS (PARTITION BY document_id ORDER BY good_through_date)
)
SELECT document_id, good_through_date, previous_date, party.party_type, party.name,
       if(list_contains(now, party), 'added', 'removed') AS change
FROM (SELECT *, unnest(list_concat(now, was)) AS party FROM steps WHERE previous_date IS NOT NULL)
WHERE list_contains(now, party) <> list_contains(was, party)
