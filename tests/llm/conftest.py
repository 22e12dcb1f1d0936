from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from deedmill.llm.joins import BROADCAST_ROWS_CONF
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    return with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Force shuffle joins, as if the tables were too large to broadcast."""
    spark.conf.set(BROADCAST_ROWS_CONF, "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset(BROADCAST_ROWS_CONF)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def small_broadcasts(spark, no_broadcasts) -> None:
    """Limit broadcasts to 20 rows so that small tables exercise the large-table code paths."""
    spark.conf.set(BROADCAST_ROWS_CONF, "20")
