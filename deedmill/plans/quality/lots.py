"""Find recorded lots that are missing from the tax roll and suggest matching tax lots."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.functions.text import address_key, is_non_empty
from deedmill.jobs import job
from deedmill.operators.frames import union_all
from deedmill.operators.paths import find_terminal_nodes
from deedmill.operators.skew import lookup
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS, RECORD_GROUPS
from deedmill.sources.tables import select_lot_attributes, read_records, read_table


def find_unmappable_lots(
    legals_by_group: Mapping[str, DataFrame], tax_lots: DataFrame
) -> DataFrame:
    """Return lots with no matching tax lot or no coordinates, with document counts per group."""
    lot_documents = union_all(
        df.select(*LOT_KEYS, DOCUMENT_ID, F.lit(group).alias("doc_group"))
        for group, df in legals_by_group.items()
    )
    count_exprs = [
        F.count_if(F.col("doc_group") == group).alias(f"{group}_documents")
        for group in legals_by_group
    ]
    document_counts = lot_documents.distinct().groupBy(LOT_KEYS).agg(*count_exprs)
    has_coordinates = F.col("xcoord").isNotNull() & F.col("ycoord").isNotNull()
    tax_lot_flags = select_lot_attributes(
        tax_lots.withColumn("placed", has_coordinates), "placed"
    )
    is_geocoded = F.col("placed")
    reason = F.when(is_geocoded.isNull(), "no_tax_lot").when(
        ~is_geocoded, "no_coordinates"
    )
    return (
        document_counts.join(tax_lot_flags, LOT_KEYS, "left")
        .select(
            *LOT_KEYS,
            reason.alias("reason"),
            *(f"{group}_documents" for group in legals_by_group),
        )
        .filter(F.col("reason").isNotNull())
    )


def match_by_address(legals: DataFrame, tax_lots: DataFrame) -> DataFrame:
    """Match lots missing from the tax roll to tax lots by borough and normalized address.

    A match is suggested only when there is exactly one candidate.
    """
    tax_lot_addresses = select_lot_attributes(tax_lots, "address")
    legals_with_address = legals.filter(
        is_non_empty("street_number") & is_non_empty("street_name")
    )
    normalized_address = address_key(F.concat_ws(" ", "street_number", "street_name"))
    unmatched_lots = lookup(
        legals_with_address, tax_lot_addresses.select(LOT_KEYS), LOT_KEYS, "left_anti"
    ).select(DOCUMENT_ID, *LOT_KEYS, normalized_address.alias("address_key"))
    is_unique = F.count("*") == 1
    candidates = tax_lot_addresses.groupBy(
        "borough", address_key("address").alias("address_key")
    ).agg(
        F.count("*").alias("candidates"),
        F.when(is_unique, F.min("block")).alias("matched_block"),
        F.when(is_unique, F.min("lot")).alias("matched_lot"),
    )
    match_results = lookup(
        unmatched_lots.distinct(), candidates, ["borough", "address_key"], "left"
    )
    return match_results.fillna({"candidates": 0}).select(
        DOCUMENT_ID,
        *LOT_KEYS,
        "address_key",
        "candidates",
        "matched_block",
        "matched_lot",
    )


def trace_splits(tax_lots: DataFrame) -> DataFrame:
    """Return each split lot's parent and root lot. The root is null if the lineage has a cycle."""
    edges = tax_lots.filter("bbl >= 1 AND appbbl >= 1").select(
        F.floor("bbl").alias("bbl"), F.floor("appbbl").alias("parent_bbl")
    )
    parents = (
        edges.filter("bbl <> parent_bbl")
        .groupBy("bbl")
        .agg(F.min("parent_bbl").alias("parent_bbl"))
    )
    roots = find_terminal_nodes(
        parents.selectExpr("bbl AS node", "parent_bbl AS target", "1 AS steps")
    )
    return parents.join(roots.toDF("bbl", "origin_bbl", "generations"), "bbl")


@job
def unmatched_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lots whose documents cannot be mapped, with the reason for each."""
    legals_by_group = {
        group: read_records(spark, data_dir, group).current().legals
        for group in RECORD_GROUPS
    }
    return find_unmappable_lots(
        legals_by_group, read_table(spark, data_dir, "tax_lots")
    )


@job
def repair_lots_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a tax lot by street address for recorded lots with no match on the lot key."""
    legals = read_records(spark, data_dir).current().legals
    return match_by_address(legals, read_table(spark, data_dir, "tax_lots"))


@job
def lot_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each split tax lot back to its original lot so its older records can be found."""
    return trace_splits(read_table(spark, data_dir, "tax_lots"))
