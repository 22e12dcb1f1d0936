"""Sales: single-lot deeds for more than a nominal amount, which is treated as the sale price."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedmill.functions.dates import epoch_day
from deedmill.jobs import job
from deedmill.operators.frames import union_all
from deedmill.operators.neighbours import find_nearest_prior_events
from deedmill.operators.quantiles import exact_median
from deedmill.operators.sequences import with_running_aggregates
from deedmill.operators.skew import lookup
from deedmill.operators.versions import aggregate_current_rows
from deedmill.sources.records import DEEDS, MORTGAGE, Records
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS
from deedmill.sources.scratch import materialize
from deedmill.sources.tables import select_lot_attributes, read_records, read_table

MIN_PRICE = 10_000


def extract_sales(records: Records) -> DataFrame:
    """Return one row per sale, with its lot, recording date, ``price`` and ``is_partial`` flag."""
    lot_summaries = aggregate_current_rows(
        records.legals,
        *(F.min(name).alias(name) for name in LOT_KEYS),
        F.expr(" AND ".join(f"min({name}) = max({name})" for name in LOT_KEYS)).alias(
            "is_one_lot"
        ),
        F.bool_or(F.col("partial_lot") == "P").alias("is_partial"),
    )
    priced_deeds = records.documents(*DEEDS).filter(F.col("doc_amount") >= MIN_PRICE)
    deeds = priced_deeds.select(
        DOCUMENT_ID, "recorded_filed", F.col("doc_amount").alias("price")
    )
    return deeds.join(lot_summaries.filter("is_one_lot"), DOCUMENT_ID).drop(
        "is_one_lot"
    )


def pair_with_previous_sale(sales: DataFrame, records: Records) -> DataFrame:
    """Add the lot's previous sale as a ``purchase`` struct, dropping sales that have none."""
    lag_columns = {"purchase": F.struct(DOCUMENT_ID, "recorded_filed", "price")}
    paired = with_running_aggregates(
        sales,
        LOT_KEYS,
        ["recorded_filed", DOCUMENT_ID],
        lasts=lag_columns,
        sized_like=records.legals,
    )
    return paired.filter(F.col("purchase").isNotNull())


def find_resales(records: Records, within_days: int) -> DataFrame:
    """Return whole-lot sales recorded at most ``within_days`` after the previous one."""
    whole_lot_sales = extract_sales(records).filter(~F.col("is_partial"))
    resales = pair_with_previous_sale(whole_lot_sales, records).select(
        F.col(DOCUMENT_ID).alias("resale_id"),
        F.col("purchase.document_id").alias("purchase_id"),
        *LOT_KEYS,
        (epoch_day("recorded_filed") - epoch_day("purchase.recorded_filed")).alias(
            "days_held"
        ),
        F.col("purchase.price").alias("bought_for"),
        F.col("price").alias("sold_for"),
        (F.col("price") / F.col("purchase.price")).alias("price_ratio"),
    )
    return resales.filter(F.col("days_held") <= within_days)


def match_financing(records: Records, within_days: int) -> DataFrame:
    """Aggregate the mortgages recorded on each sale's lot from that day to ``within_days`` later.

    To avoid a range join between sales and mortgages, events are pre-aggregated by lot and day,
    summed over a sliding window, and joined back to each sale on its lot and day.
    """
    day = epoch_day("recorded_filed").alias("day")
    sales = materialize(
        extract_sales(records).select(DOCUMENT_ID, *LOT_KEYS, "price", day)
    )
    loans = records.lots_of(
        records.documents(MORTGAGE).select(DOCUMENT_ID, "doc_amount", day)
    )
    daily_totals = (
        union_all([loans, sales.select(*LOT_KEYS, "day")])
        .groupBy(*LOT_KEYS, "day")
        .agg(
            F.count(DOCUMENT_ID).alias("mortgages"),
            F.sum("doc_amount").alias("financed"),
        )
    )
    lookahead_window = (
        Window.partitionBy(LOT_KEYS).orderBy("day").rangeBetween(0, within_days)
    )
    window_totals = daily_totals.withColumns(
        {name: F.sum(name).over(lookahead_window) for name in ("mortgages", "financed")}
    ).fillna(0)
    return sales.join(window_totals, [*LOT_KEYS, "day"]).select(
        *(DOCUMENT_ID, *LOT_KEYS, "price", "mortgages", "financed"),
        (F.col("financed") / F.col("price")).alias("loan_to_price"),
        (F.col("mortgages") == 0).alias("is_cash"),
    )


def compute_median_prices(sales: DataFrame, tax_lots: DataFrame) -> DataFrame:
    """Compute the exact median price per square foot of building area, by ZIP code and year."""
    built_lots = tax_lots.filter("zipcode IS NOT NULL AND bldgarea > 0")
    prices_per_sqft = lookup(
        sales, select_lot_attributes(built_lots, "zipcode", "bldgarea"), LOT_KEYS
    ).select(
        "zipcode",
        F.year("recorded_filed").alias("year"),
        (F.col("price") / F.col("bldgarea")).alias("rate"),
    )
    prior_year_window = (
        Window.partitionBy("zipcode").orderBy("year").rangeBetween(-1, -1)
    )
    return exact_median(prices_per_sqft, ["zipcode", "year"], "rate").select(
        "zipcode",
        "year",
        F.col("count").alias("sale_count"),
        F.col("median").alias("median_price"),
        (F.col("median") / F.max("median").over(prior_year_window)).alias(
            "ratio_to_previous"
        ),
    )


def find_comparables(
    sales: DataFrame,
    tax_lots: DataFrame,
    count: int,
    radius_feet: float,
    within_days: int,
) -> DataFrame:
    """For each sale, find the nearest sales of other lots in the preceding ``within_days``."""
    coordinates = select_lot_attributes(
        tax_lots.dropna(subset=["xcoord", "ycoord"]), "xcoord", "ycoord"
    )
    events = lookup(sales, coordinates, LOT_KEYS).select(
        F.col(DOCUMENT_ID).alias("id"),
        F.concat_ws("/", *LOT_KEYS).alias("site"),
        F.col("xcoord").alias("x"),
        F.col("ycoord").alias("y"),
        epoch_day("recorded_filed").alias("day"),
        F.col("price").alias("value"),
    )
    nearest = find_nearest_prior_events(events, count, radius_feet, within_days)
    return nearest.toDF(
        DOCUMENT_ID, "position", "comparable_id", "comparable_price", "distance_feet"
    )


@job
def quick_resales(
    spark: SparkSession, data_dir: str, within_days: int = 365
) -> DataFrame:
    """Find whole lots resold within a year (by default), with the change in price."""
    return find_resales(read_records(spark, data_dir), within_days)


@job
def purchase_financing(
    spark: SparkSession, data_dir: str, within_days: int = 60
) -> DataFrame:
    """Classify purchases as cash or financed from the mortgages recorded soon after each sale."""
    return match_financing(read_records(spark, data_dir), within_days)


@job
def price_per_square_foot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the median sale price per square foot of building area by ZIP code and year."""
    sales = extract_sales(read_records(spark, data_dir))
    return compute_median_prices(sales, read_table(spark, data_dir, "tax_lots"))


@job
def nearest_comparable_sales(
    spark: SparkSession,
    data_dir: str,
    count: int = 3,
    radius_feet: float = 500.0,
    within_days: int = 365,
) -> DataFrame:
    """Find the nearest recent sales to use as comparables for each sale."""
    sales = extract_sales(read_records(spark, data_dir))
    tax_lots = read_table(spark, data_dir, "tax_lots")
    return find_comparables(sales, tax_lots, count, radius_feet, within_days)
