WITH RECURSIVE parents AS (
    SELECT trunc(bbl)::BIGINT AS bbl, min(trunc(appbbl))::BIGINT AS parent_bbl
    FROM tax_lots t WHERE t.bbl >= 1 AND appbbl >= 1 AND trunc(t.bbl) <> trunc(appbbl) GROUP BY 1
), descent AS (
    SELECT bbl, parent_bbl AS origin_bbl, 1 AS generations
    FROM parents WHERE parent_bbl NOT IN (SELECT bbl FROM parents)
    UNION ALL
    SELECT p.bbl, origin_bbl, generations + 1 FROM parents p JOIN descent d ON p.parent_bbl = d.bbl
)
SELECT * FROM parents LEFT JOIN descent USING (bbl)
