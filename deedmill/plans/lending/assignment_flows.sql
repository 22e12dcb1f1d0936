WITH flows AS (
    SELECT assignor, assignee, count(*) AS transfers,
           min(recorded_filed) AS first_recorded, max(recorded_filed) AS last_recorded
    FROM assignment_pairs GROUP BY ALL
)
SELECT f.assignor, f.assignee, f.transfers, f.transfers - coalesce(back.transfers, 0) AS net_transfers,
       f.first_recorded, f.last_recorded
FROM flows f LEFT JOIN flows back ON back.assignor = f.assignee AND back.assignee = f.assignor
