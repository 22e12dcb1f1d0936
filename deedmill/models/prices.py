"""Sale price prediction and a repeat-sales price index."""

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from deedmill.jobs import job
from deedmill.models.features import category, log_size, with_features
from deedmill.operators.frames import build_report
from deedmill.operators.skew import lookup
from deedmill.plans.market.sales import (
    MIN_PRICE,
    extract_sales,
    pair_with_previous_sale,
)
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS
from deedmill.sources.scratch import materialize_with_metrics
from deedmill.sources.tables import select_lot_attributes, read_records, read_table

_NUMERIC_FEATURES = (
    "assesstot",
    "assessland",
    "bldgarea",
    "lotarea",
    "unitsres",
    "numfloors",
)
_CATEGORICAL_FEATURES = ("zipcode", "landuse", "bldgclass")
_L2_PENALTY = 1e-3


def predict_prices(sales: DataFrame, tax_lots: DataFrame, from_year: int) -> DataFrame:
    """Predict sale prices from ``from_year`` onwards with a model trained on earlier sales.

    Fits a ridge regression of log price on the lot's numeric attributes, type and location, with
    year fixed effects. Predictions use the effect of the last training year.
    """
    year = F.year("recorded_filed")
    is_training = year < from_year
    enriched_sales, metrics = materialize_with_metrics(
        lookup(
            sales,
            select_lot_attributes(tax_lots, *_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES),
            LOT_KEYS,
        ),
        last_year=F.max(F.when(is_training, year)),
        lowest=F.min(F.when(is_training, F.col("price"))),
        highest=F.max(F.when(is_training, F.col("price"))),
    )
    if metrics["lowest"] == metrics["highest"]:
        fallback_price = F.lit(float(metrics["lowest"] or MIN_PRICE)).alias(
            "predicted_price"
        )
        return enriched_sales.filter(~is_training).select(
            DOCUMENT_ID, "price", fallback_price
        )

    numeric_features = [
        *map(log_size, _NUMERIC_FEATURES),
        *(log_size(name) == 0 for name in _NUMERIC_FEATURES),
    ]
    tokens = F.array(
        *map(category, ("borough", "zipcode", "landuse")),
        category("building", F.left("bldgclass", F.lit(1))),
        category("year", F.least(year, F.lit(metrics["last_year"]))),
    )
    features_df = with_features(enriched_sales, numeric_features, tokens, slots=1024)
    train_df = features_df.filter(is_training).withColumn("label", F.log("price"))
    model = LinearRegression(solver="normal", regParam=_L2_PENALTY).fit(train_df)
    # Clamp the log price so that exp() cannot underflow or overflow a double.
    price = F.exp(F.least(F.greatest("prediction", F.lit(-700.0)), F.lit(700.0)))
    predictions = model.transform(features_df.filter(~is_training))
    return predictions.select(DOCUMENT_ID, "price", price.alias("predicted_price"))


def fit_price_index(sale_pairs: DataFrame) -> DataFrame:
    """Fit a yearly repeat-sales price index (Bailey, Muth and Nourse, 1963).

    The least-squares fit needs only the pair count and total log return per purchase year and sale
    year. Spark computes this aggregate, so the collected size depends only on the number of years.
    The base year (the first) is 100; years not connected to it through sale pairs get a null index.
    """
    year_pairs = (
        sale_pairs.groupBy(
            F.year("purchase.recorded_filed").alias("bought"),
            F.year("recorded_filed").alias("sold"),
        )
        .agg(
            F.count("*").alias("pairs"),
            F.sum(F.log(F.col("price") / F.col("purchase.price"))).alias("gain"),
        )
        .filter("bought <> sold")
    )
    schema_ddl = "year int, pairs bigint, price_index double"
    return build_report(
        sale_pairs.sparkSession, _solve_index(year_pairs.collect()), schema_ddl
    )


def _solve_index(year_pairs: list[Row]) -> list[tuple[int, int, float | None]]:
    years = sorted({year for row in year_pairs for year in (row.bought, row.sold)})
    pair_counts = np.zeros((len(years), len(years)))
    log_returns = np.zeros(len(years))
    for row in year_pairs:
        indices = [years.index(row.bought), years.index(row.sold)]
        pair_counts[indices, indices[::-1]] += row.pairs
        log_returns[indices] += (-row.gain, row.gain)

    base_mask = np.arange(len(years)) == 0
    connected_mask = base_mask
    for _ in years:
        connected_mask = connected_mask | (pair_counts @ connected_mask > 0)
    free_mask = connected_mask & ~base_mask
    pairs_per_year = pair_counts.sum(axis=1)
    log_levels = np.zeros(len(years))
    log_levels[free_mask] = np.linalg.solve(
        (np.diag(pairs_per_year) - pair_counts)[np.ix_(free_mask, free_mask)],
        log_returns[free_mask],
    )
    return [
        (year, int(count), float(100 * np.exp(log_level)) if is_connected else None)
        for year, count, log_level, is_connected in zip(
            years, pairs_per_year, log_levels, connected_mask
        )
    ]


@job
def sale_price_model(
    spark: SparkSession, data_dir: str, from_year: int = 2012
) -> DataFrame:
    """Train a sale price model on tax-lot attributes and predict the prices of later sales."""
    sales = extract_sales(read_records(spark, data_dir))
    return predict_prices(sales, read_table(spark, data_dir, "tax_lots"), from_year)


@job
def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a yearly price index from the lots that were sold more than once."""
    records = read_records(spark, data_dir)
    return fit_price_index(pair_with_previous_sale(extract_sales(records), records))
