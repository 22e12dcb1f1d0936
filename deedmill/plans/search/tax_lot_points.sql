SELECT borocode, block, lot, xcoord, ycoord, lon, lat
FROM distinct_tax_lots JOIN projected_points ON x = xcoord AND y = ycoord
