"""Link buyers by shared mailing address to identify companies with a common owner.

Names are linked through their address rather than pairwise, so an address shared by thousands of
names produces thousands of edges instead of millions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.functions.text import is_non_empty
from deedmill.jobs import job
from deedmill.operators.components import with_component
from deedmill.operators.paths import count_group_hops
from deedmill.operators.skew import lookup
from deedmill.plans.search.lookups import (
    EXAMPLE_BOROUGH,
    EXAMPLE_NUMBER,
    EXAMPLE_STREET,
    buyers_at,
)
from deedmill.sources.records import Records
from deedmill.sources.schemas import DOCUMENT_ID
from deedmill.sources.scratch import materialize
from deedmill.sources.tables import read_history, read_records


def get_named_buyers(records: Records) -> DataFrame:
    """Return distinct deed, date, ``name`` and ``address_1`` rows for buyers with a name."""
    named_buyers = records.buyers().filter(is_non_empty("name"))
    return materialize(
        named_buyers.select(
            DOCUMENT_ID, "recorded_filed", "name", "address_1"
        ).distinct()
    )


def find_shared_addresses(buyers: DataFrame) -> DataFrame:
    """Return mailing addresses used by at least two names, with the most frequent name at each."""
    buyers_with_address = buyers.filter(is_non_empty("address_1"))
    frequency_sort_key = F.struct((-F.col("count")).alias("rank"), "name")
    name_stats = (
        buyers_with_address.groupBy("address_1", "name")
        .count()
        .groupBy("address_1")
        .agg(
            F.count("*").alias("names"),
            F.min(frequency_sort_key)["name"].alias("top_name"),
        )
    )
    deed_stats = buyers_with_address.groupBy("address_1").agg(
        F.count_distinct(DOCUMENT_ID).alias("deeds"),
        F.min("recorded_filed").alias("first_recorded"),
        F.max("recorded_filed").alias("last_recorded"),
    )
    shared_addresses = name_stats.filter("names > 1").join(deed_stats, "address_1")
    return shared_addresses.select(
        "address_1", "names", "deeds", "top_name", "first_recorded", "last_recorded"
    )


def group_into_networks(buyers: DataFrame) -> DataFrame:
    """Return each name's network (connected component over shared addresses) and its size."""
    name_addresses = _get_name_address_pairs(buyers)
    hubs = name_addresses.groupBy("address_1").agg(F.min("name").alias("hub"))
    edges = lookup(name_addresses, hubs, ["address_1"]).select("name", "hub")
    purchases = materialize(
        with_component(buyers.select("name", DOCUMENT_ID), "name", edges)
    )
    names = purchases.select("name", "component").distinct()
    name_stats = names.groupBy("component").agg(
        F.min("name").alias("network"), F.count("*").alias("network_names")
    )
    deed_stats = purchases.groupBy("component").agg(
        F.count_distinct(DOCUMENT_ID).alias("network_deeds")
    )
    return lookup(names, name_stats.join(deed_stats, "component"), ["component"]).drop(
        "component"
    )


def find_reachable_names(buyers: DataFrame, start_names: DataFrame) -> DataFrame:
    """Find names reachable from ``start_names`` via shared addresses, with hop and deed counts."""
    reachable = count_group_hops(
        _get_name_address_pairs(buyers), start_names.select("name")
    )
    purchases = buyers.join(reachable.toDF("name", "hops"), "name").groupBy(
        "name", "hops"
    )
    return purchases.agg(F.count_distinct(DOCUMENT_ID).alias("deeds"))


def _get_name_address_pairs(buyers: DataFrame) -> DataFrame:
    return (
        buyers.filter(is_non_empty("address_1")).select("name", "address_1").distinct()
    )


@job
def shared_mailing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mailing addresses shared by multiple buyer names."""
    return find_shared_addresses(get_named_buyers(read_records(spark, data_dir)))


@job
def ownership_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all buyer names into networks connected by shared mailing addresses."""
    return group_into_networks(get_named_buyers(read_records(spark, data_dir)))


@job
def ownership_hops(
    spark: SparkSession,
    data_dir: str,
    street_pattern: str = EXAMPLE_STREET,
    street_number: str = EXAMPLE_NUMBER,
    borough: int = EXAMPLE_BOROUGH,
) -> DataFrame:
    """Traverse shared mailing addresses, starting from the latest buyers at a street address."""
    history = read_history(spark, data_dir)
    property_buyers = buyers_at(history, street_pattern, street_number, borough).filter(
        is_non_empty("name")
    )
    latest_deed = property_buyers.orderBy(F.desc("recorded_filed"), DOCUMENT_ID).limit(
        1
    )
    buyers = get_named_buyers(read_records(spark, data_dir))
    return find_reachable_names(
        buyers, buyers.join(latest_deed, DOCUMENT_ID, "left_semi")
    )
