WITH lots AS (
    SELECT * FROM released_lots WHERE borocode IS NOT NULL AND block IS NOT NULL AND lot IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY release, borocode, block, lot ORDER BY file_name, line_no) = 1
), steps AS (
    SELECT release AS old_release, lead(release) OVER (ORDER BY release) AS new_release
    FROM (SELECT DISTINCT release FROM tax_roll_lines WHERE release <> '')
    QUALIFY new_release IS NOT NULL
)
SELECT old_release, new_release, borocode, block, lot,
       CASE WHEN a.release IS NULL THEN 'added' WHEN b.release IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       a.ownername AS old_ownername, b.ownername AS new_ownername,
       a.unitsres AS old_unitsres, b.unitsres AS new_unitsres,
       a.assesstot AS old_assesstot, b.assesstot AS new_assesstot
FROM (FROM lots JOIN steps ON release = old_release) a
FULL JOIN (FROM lots JOIN steps ON release = new_release) b
     USING (old_release, new_release, borocode, block, lot)
WHERE a.release IS NULL OR b.release IS NULL OR a.ownername IS DISTINCT FROM b.ownername
   OR a.unitsres IS DISTINCT FROM b.unitsres OR a.assesstot IS DISTINCT FROM b.assesstot
