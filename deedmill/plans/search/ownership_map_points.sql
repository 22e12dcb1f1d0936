SELECT lon, lat, found.* FROM example_owner_deeds found JOIN projected_points USING (x, y)
