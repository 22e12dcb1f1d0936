"""Land-record processing on Spark: from raw export files to flat tables, searches and models."""
