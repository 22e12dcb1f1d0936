SELECT * FROM example_owner_deeds
