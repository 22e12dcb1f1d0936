"""Search queries over the records, and map layers built from the results."""
