SELECT DISTINCT borough, block, lot FROM real_legals
WHERE borough = 1 AND street_number = '60' AND starts_with(street_name, 'VAN BUREN')
