SELECT fetched_on, catalog_modified,
       lag(catalog_modified IGNORE NULLS) OVER (ORDER BY fetched_on) AS stored_before,
       CASE WHEN catalog_modified IS NULL THEN 'error'
            WHEN catalog_modified = stored_before THEN 'skip' ELSE 'refresh' END AS action
FROM catalog_dates
