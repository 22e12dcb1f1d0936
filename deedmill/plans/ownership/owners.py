"""Current owners: the grantees of each lot's latest deed with at least one named grantee."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.functions.text import empty_to_null, is_non_empty, name_key
from deedmill.jobs import job
from deedmill.operators.frames import first_per_group, union_all
from deedmill.operators.sequences import with_running_aggregates
from deedmill.operators.skew import lookup, join_many_to_many
from deedmill.plans.search.lookups import OWNER_LINKS, latest_buyer_ordering
from deedmill.sources.records import DEEDS, GRANTEE, GRANTOR, TAX_LIEN, Records
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS
from deedmill.sources.scratch import materialize
from deedmill.sources.tables import select_lot_attributes, read_records, read_table


def get_title_deeds_and_grantees(records: Records) -> tuple[DataFrame, DataFrame]:
    """Return each lot's current title deed, and the grantee names of all deeds.

    A deed may have many lots and many grantees, so callers aggregate one side before joining.
    """
    deeds = records.documents(*DEEDS).select(
        DOCUMENT_ID, "recorded_filed", "doc_amount"
    )
    grantees = materialize(records.names_of(deeds, GRANTEE))
    deed_lots = records.lots_of(grantees.drop("name").distinct())
    latest_deeds = first_per_group(
        deed_lots, LOT_KEYS, [F.desc("recorded_filed"), F.desc(DOCUMENT_ID)]
    )
    return latest_deeds, grantees.select(DOCUMENT_ID, "name")


def list_owners(records: Records) -> DataFrame:
    """Return one row per lot, with its title deed and sorted owner names."""
    deeds, grantees = get_title_deeds_and_grantees(records)
    names = grantees.groupBy(DOCUMENT_ID).agg(
        F.sort_array(F.collect_list("name")).alias("owners")
    )
    lot_owners = lookup(deeds, names, [DOCUMENT_ID])
    return lot_owners.select(
        *LOT_KEYS, DOCUMENT_ID, "recorded_filed", "doc_amount", "owners"
    )


def summarise_holdings(records: Records, tax_lots: DataFrame) -> DataFrame:
    """Sum lots, residential units and assessed value per owner, crediting joint owners in full."""
    deeds, grantees = get_title_deeds_and_grantees(records)
    enriched_lots = lookup(
        deeds,
        select_lot_attributes(tax_lots, "unitsres", "assesstot"),
        LOT_KEYS,
        "left",
    )
    per_deed = enriched_lots.groupBy(DOCUMENT_ID, "borough").agg(
        F.count("*").alias("lots"),
        F.sum("unitsres").alias("homes"),
        F.sum("assesstot").alias("value"),
    )
    sums = (F.sum(name).alias(name) for name in ("lots", "homes", "value"))
    totals = grantees.join(per_deed, DOCUMENT_ID).groupBy("name", "borough").agg(*sums)
    return (
        totals.groupBy("name")
        .agg(
            F.sum("lots").alias("lots"),
            F.count("*").alias("boroughs"),
            F.sum("homes").alias("res_units"),
            F.sum("value").alias("assessed_value"),
        )
        .fillna(0)
    )


def find_owner_mismatches(records: Records, tax_lots: DataFrame) -> DataFrame:
    """Return lots whose tax roll owner matches none of the deed owners after name normalisation."""
    deeds, grantees = get_title_deeds_and_grantees(records)
    roll_owners = lookup(
        deeds,
        select_lot_attributes(tax_lots.filter(is_non_empty("ownername")), "ownername"),
        LOT_KEYS,
    )
    grantee_keys = grantees.select(DOCUMENT_ID, name_key("name").alias("spelling"))
    mismatches = roll_owners.withColumn("spelling", name_key("ownername")).join(
        grantee_keys, [DOCUMENT_ID, "spelling"], "left_anti"
    )
    first_owners = grantees.groupBy(DOCUMENT_ID).agg(F.min("name").alias("deed_owner"))
    return lookup(mismatches, first_owners, [DOCUMENT_ID]).select(
        *LOT_KEYS,
        F.col("ownername").alias("roll_owner"),
        DOCUMENT_ID,
        "recorded_filed",
        "deed_owner",
    )


def match_liens_to_owners(
    real_records: Records, personal_records: Records
) -> DataFrame:
    """For each lot and owner, aggregate the tax liens that name the owner as debtor.

    A name may have many lots and many liens. To avoid joining them many-to-many, both are unioned
    into one event timeline, where a running total counts the liens before each purchase.
    """
    liens = personal_records.documents(TAX_LIEN).select(
        DOCUMENT_ID, "recorded_filed", "doc_amount"
    )
    daily_liens = materialize(
        personal_records.names_of(liens, GRANTOR)
        .groupBy("name", "recorded_filed")
        .agg(F.count("*").alias("filed"), F.sum("doc_amount").alias("claimed"))
    )
    totals = daily_liens.groupBy("name").agg(
        F.sum("filed").alias("liens"),
        F.coalesce(F.sum("claimed"), F.lit(0.0)).alias("lien_amount"),
    )
    deeds, grantees = get_title_deeds_and_grantees(real_records)
    debtors = materialize(lookup(grantees, totals, ["name"]))
    debtor_lots = materialize(
        deeds.drop("doc_amount").join(debtors, DOCUMENT_ID, "left_semi")
    )
    debtor_purchases = join_many_to_many(debtor_lots, debtors, [DOCUMENT_ID]).drop(
        DOCUMENT_ID
    )
    events = union_all([debtor_purchases, daily_liens]).withColumn(
        "is_lien", F.col("filed").isNotNull()
    )
    running_totals = with_running_aggregates(
        events,
        ["name"],
        ["recorded_filed", "is_lien"],
        sums={"earlier": F.col("filed")},
    )
    since_purchase = (F.col("liens") - F.col("earlier")).alias("liens_since_purchase")
    return running_totals.filter(~F.col("is_lien")).select(
        *LOT_KEYS, "name", "liens", since_purchase, "lien_amount"
    )


def count_linked_purchases(records: Records) -> DataFrame:
    """Count purchases matching each lot's latest buyer on name, each address line, or any of them.

    To avoid a self-join, purchases are counted by every combination of the three columns, and the
    number matching at least one is derived using the inclusion-exclusion principle.
    """
    purchases = materialize(
        records.buyers().select(DOCUMENT_ID, "recorded_filed", *OWNER_LINKS).distinct()
    ).withColumn(
        "buyer", F.struct(*(empty_to_null(name).alias(name) for name in OWNER_LINKS))
    )

    def build_match_key(columns: tuple[str, ...]) -> Column:
        values = F.array(*(F.col("buyer")[name] for name in columns))
        return F.struct(F.lit("+".join(columns)).alias("links"), values.alias("values"))

    subsets = [
        columns for size in (1, 2, 3) for columns in combinations(OWNER_LINKS, size)
    ]
    match_keys = (
        purchases.groupBy("buyer")
        .count()
        .select("buyer", "count", F.inline(F.array(*map(build_match_key, subsets))))
        .filter(~F.exists("values", F.isnull))
    )
    totals = match_keys.groupBy("links", "values").agg(F.sum("count").alias("sharing"))
    match_count = F.col("sharing")
    counts = (
        lookup(match_keys, totals, ["links", "values"])
        .groupBy("buyer")
        .agg(
            *(
                F.sum(F.when(F.col("links") == name, match_count)).alias(f"by_{name}")
                for name in OWNER_LINKS
            ),
            F.sum(
                F.when(F.size("values") == 2, -match_count).otherwise(match_count)
            ).alias("linked"),
        )
    )
    per_deed = first_per_group(purchases, [DOCUMENT_ID], latest_buyer_ordering())
    per_lot = first_per_group(
        records.lots_of(
            per_deed.select(DOCUMENT_ID, "recorded_filed", "name", "buyer")
        ),
        LOT_KEYS,
        [F.desc("recorded_filed"), DOCUMENT_ID],
    )
    linked = lookup(per_lot, counts, ["buyer"], "left")
    return linked.select(
        *LOT_KEYS, DOCUMENT_ID, "name", *counts.drop("buyer").columns
    ).fillna(0)


@job
def current_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current owners of every lot, based on its latest deed."""
    return list_owners(read_records(spark, data_dir))


@job
def owner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the lots, residential units and assessed value held by each current owner."""
    return summarise_holdings(
        read_records(spark, data_dir), read_table(spark, data_dir, "tax_lots")
    )


@job
def stale_tax_roll_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lots whose tax roll owner does not match any owner on the deed."""
    records = read_records(spark, data_dir)
    return find_owner_mismatches(records, read_table(spark, data_dir, "tax_lots"))


@job
def owners_with_tax_liens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lots whose current owner is named as debtor in a tax lien."""
    return match_liens_to_owners(
        read_records(spark, data_dir), read_records(spark, data_dir, "personal")
    )


@job
def deep_ownership_all_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases linked by name or address to the latest buyer of every lot."""
    return count_linked_purchases(read_records(spark, data_dir))
