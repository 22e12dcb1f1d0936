"""Rule-based scoring of deeds for title fraud review.

Recorded deeds have no fraud labels to train on, so the score combines predefined signals, each
between 0 and 1, and reports which ones contributed. It ranks deeds for review and is not a
probability.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.functions.text import is_fuzzy_match, normalize_text, sort_words
from deedmill.jobs import job
from deedmill.operators.skew import lookup, join_many_to_many
from deedmill.plans.market.sales import extract_sales
from deedmill.plans.ownership.networks import group_into_networks, get_named_buyers
from deedmill.plans.ownership.title import trace_deeds
from deedmill.session import run_concurrently
from deedmill.sources.records import DEEDS, GRANTEE, GRANTOR, Records
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS
from deedmill.sources.scratch import materialize
from deedmill.sources.tables import select_lot_attributes, read_records, read_table

# Each weight is the score a deed gets when that signal is 1 and all others are 0.
SIGNAL_WEIGHTS = {
    "broken_chain": 0.5,
    "odd_price": 0.4,
    "quick_resale": 0.3,
    "buyer_network": 0.4,
}

QUICK_RESALE_DAYS = 365
# The price outlier signal rises linearly from 0 to 1 over this range of absolute z-scores.
PRICE_OUTLIER_Z_RANGE = (2.0, 5.0)

_LINK_KEYS = [DOCUMENT_ID, "previous_id"]
_MIN_PRICE_SPREAD = 0.15
_IQR_PER_STDDEV = 1.349
_PRIOR_VALID_DEEDS = 2


def score_deeds(records: Records, tax_lots: DataFrame) -> DataFrame:
    """Return every deed with its signals, a ``score`` from 0 to 1, and the ``reasons`` for it."""
    buyers = get_named_buyers(records)
    title_signals, price_signals, networks = run_concurrently(
        tax_lots.sparkSession,
        lambda build: materialize(build()),
        [
            lambda: _title_signals(records),
            lambda: _price_signal(records, tax_lots),
            lambda: group_into_networks(buyers).select("name", "network"),
        ],
    )
    deeds = records.documents(*DEEDS).select(
        DOCUMENT_ID, "recorded_filed", "doc_amount"
    )
    for signals in (
        title_signals,
        price_signals,
        _network_signal(buyers, networks, title_signals),
    ):
        deeds = deeds.join(signals, DOCUMENT_ID, "left")

    score_complement = F.lit(1.0)
    for name, weight in SIGNAL_WEIGHTS.items():
        score_complement *= 1 - weight * F.col(name)
    reasons = F.array_compact(
        F.array(*(F.when(F.col(name) > 0, name) for name in SIGNAL_WEIGHTS))
    )
    return deeds.fillna(0.0, list(SIGNAL_WEIGHTS)).withColumns(
        {"score": 1 - score_complement, "reasons": reasons}
    )


def _title_signals(records: Records) -> DataFrame:
    """Compute the ``broken_chain`` (seller was not the prior buyer) and ``quick_resale`` signals.

    Links whose names differ only in spelling are treated as intact. Unknown lots and partial-lot
    sales are excluded because their deeds do not form a single chain of title.
    """
    partial_legals = records.current().legals.filter("partial_lot = 'P'")
    partial_lots = partial_legals.select(DOCUMENT_ID, *LOT_KEYS).distinct()
    chain = trace_deeds(records).filter("block > 0 AND lot > 0")
    for id_col in _LINK_KEYS:
        chain = chain.join(
            partial_lots.withColumnRenamed(DOCUMENT_ID, id_col),
            [id_col, *LOT_KEYS],
            "left_anti",
        )
    chain = materialize(chain.select(*_LINK_KEYS, "days_held", "link"))
    is_broken = F.col("link") == "broken"
    fuzzy_matches = _find_fuzzy_matched_links(
        chain.filter(is_broken).select(_LINK_KEYS).distinct(), records
    )
    annotated = lookup(
        chain, fuzzy_matches.withColumn("respelt", F.lit(True)), _LINK_KEYS, "left"
    )
    resale_signal = F.greatest(1 - F.col("days_held") / QUICK_RESALE_DAYS, F.lit(0.0))
    return annotated.groupBy(DOCUMENT_ID).agg(
        F.avg((is_broken & F.col("respelt").isNull()).cast("double")).alias(
            "broken_chain"
        ),
        F.avg(resale_signal).alias("quick_resale"),
    )


def _find_fuzzy_matched_links(links: DataFrame, records: Records) -> DataFrame:
    """Find links where a seller matches a buyer on the prior deed, ignoring typos or word order."""

    def join_party_names(id_col: str, role: int, name_col: str) -> DataFrame:
        parties = records.names_of(
            links.select(F.col(id_col).alias(DOCUMENT_ID)).distinct(), role
        )
        normalized = parties.select(
            F.col(DOCUMENT_ID).alias(id_col), normalize_text("name").alias(name_col)
        )
        return materialize(links.join(normalized, id_col))

    sellers = join_party_names(DOCUMENT_ID, GRANTOR, "seller")
    buyers = join_party_names("previous_id", GRANTEE, "buyer")
    seller, buyer = F.col("seller"), F.col("buyer")
    is_match = is_fuzzy_match(seller, buyer) | is_fuzzy_match(
        sort_words(seller), sort_words(buyer)
    )
    return (
        join_many_to_many(sellers, buyers, _LINK_KEYS)
        .filter(is_match)
        .select(_LINK_KEYS)
        .distinct()
    )


def _price_signal(records: Records, tax_lots: DataFrame) -> DataFrame:
    """Score outliers in price over assessed value among sales with the same land use and year."""
    assessed = select_lot_attributes(
        tax_lots.filter("assesstot > 0"), "assesstot", "landuse"
    ).fillna(0)
    ratios = materialize(
        lookup(extract_sales(records), assessed, LOT_KEYS).select(
            DOCUMENT_ID,
            "landuse",
            F.year("recorded_filed").alias("year"),
            F.log(F.col("price") / F.col("assesstot")).alias("ratio"),
        )
    )
    group_keys = ["landuse", "year"]
    quartiles = ratios.groupBy(group_keys).agg(
        F.percentile_approx("ratio", [0.25, 0.5, 0.75]).alias("quartiles")
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    robust_stddev = F.greatest((q3 - q1) / _IQR_PER_STDDEV, F.lit(_MIN_PRICE_SPREAD))
    min_z, max_z = PRICE_OUTLIER_Z_RANGE
    signal = (F.abs(F.col("ratio") - median) / robust_stddev - min_z) / (max_z - min_z)
    clipped = F.least(F.greatest(signal, F.lit(0.0)), F.lit(1.0))
    return lookup(ratios, quartiles, group_keys).select(
        DOCUMENT_ID, clipped.alias("odd_price")
    )


def _network_signal(
    buyers: DataFrame, networks: DataFrame, title_signals: DataFrame
) -> DataFrame:
    """Compute the smoothed broken-chain rate across the other purchases of the buyer's network."""
    purchases = (
        buyers.join(networks, "name")
        .select(DOCUMENT_ID, "network")
        .distinct()
        .join(title_signals, DOCUMENT_ID)
    )
    network_stats = purchases.groupBy("network").agg(
        F.count("*").alias("deeds"), F.sum("broken_chain").alias("broken")
    )
    other_broken_chains = F.greatest(
        F.col("broken") - F.col("broken_chain"), F.lit(0.0)
    )
    broken_rate = other_broken_chains / (F.col("deeds") - 1 + _PRIOR_VALID_DEEDS)
    purchases_with_stats = lookup(purchases, network_stats, ["network"])
    return purchases_with_stats.groupBy(DOCUMENT_ID).agg(
        F.max(broken_rate).alias("buyer_network")
    )


@job
def unusual_deed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deeds for title fraud risk by price, chain of title, quick resale and buyer network."""
    return score_deeds(
        read_records(spark, data_dir), read_table(spark, data_dir, "tax_lots")
    )
