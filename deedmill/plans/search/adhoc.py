"""Ad hoc Spark SQL queries for cases the predefined jobs do not cover."""

from pyspark.sql import DataFrame, SparkSession

from deedmill.jobs import job
from deedmill.sources.tables import register_views


@job
def sql_query(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the tables in a data directory, such as ``real_flat``."""
    register_views(spark, data_dir)
    return spark.sql(statement)
