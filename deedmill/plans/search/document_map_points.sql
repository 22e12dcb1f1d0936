SELECT lon, lat, found.* FROM example_name_documents found JOIN projected_points USING (x, y)
