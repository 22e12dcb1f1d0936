SELECT name, count(*) AS lots, count(DISTINCT borough) AS boroughs,
       coalesce(sum(unitsres), 0)::BIGINT AS res_units, coalesce(sum(assesstot), 0) AS assessed_value
FROM lot_owners LEFT JOIN distinct_tax_lots USING (borough, block, lot)
GROUP BY name
