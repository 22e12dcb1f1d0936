"""Convert results to map layers: longitude/latitude points and totals per grid cell."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedmill.functions.projection import STATE_PLANE, LambertConformalConic
from deedmill.jobs import job
from deedmill.operators.skew import lookup
from deedmill.plans.search.lookups import (
    EXAMPLE_BOROUGH,
    EXAMPLE_NAME,
    EXAMPLE_NUMBER,
    EXAMPLE_STREET,
    deep_ownership,
    document_search,
)
from deedmill.sources.records import DEEDS, MORTGAGE, Records
from deedmill.sources.schemas import DOCUMENT_ID, LOT_KEYS, TAX_LOT_KEYS
from deedmill.sources.scratch import materialize
from deedmill.sources.tables import select_lot_attributes, read_records, read_table

CELL_SIZES_FEET = (1000, 4000, 16000)


def as_points(
    df: DataFrame,
    x_col: str = "x",
    y_col: str = "y",
    projection: LambertConformalConic = STATE_PLANE,
) -> DataFrame:
    """Prepend ``lon`` and ``lat`` columns, dropping rows without valid coordinates."""
    easting = F.col(x_col).try_cast("double")
    northing = F.col(y_col).try_cast("double")
    valid_df = df.filter(
        easting.isNotNull()
        & northing.isNotNull()
        & ~F.isnan(easting)
        & ~F.isnan(northing)
    )
    lon, lat = projection.lon_lat(easting, northing)
    return valid_df.select(lon.alias("lon"), lat.alias("lat"), "*")


def count_per_cell(
    records: Records, tax_lots: DataFrame, cell_sizes: Sequence[int] = CELL_SIZES_FEET
) -> DataFrame:
    """Count lots, deeds and mortgages per grid cell.

    A document is counted once in every cell that contains one of its lots.
    """
    documents = records.documents(*DEEDS, MORTGAGE).select(
        DOCUMENT_ID, (F.col("doc_type") == MORTGAGE).alias("is_mortgage")
    )
    lot_coords = select_lot_attributes(
        tax_lots.dropna(subset=["xcoord", "ycoord"]), "xcoord", "ycoord"
    )
    lot_documents = materialize(records.lots_of(documents))
    cell_keys = ["cell_size", "cell_x", "cell_y"]

    def assign_cells(df: DataFrame) -> DataFrame:
        exploded_df = lookup(df, lot_coords, LOT_KEYS).withColumn(
            "cell_size", F.explode(F.lit(list(cell_sizes)))
        )
        return exploded_df.withColumns(
            {
                f"cell_{axis}": F.floor(F.col(f"{axis}coord") / F.col("cell_size"))
                for axis in "xy"
            }
        )

    lot_counts = (
        assign_cells(lot_documents.select(LOT_KEYS).distinct())
        .groupBy(cell_keys)
        .agg(F.count("*").alias("lots"))
    )
    document_counts = (
        assign_cells(lot_documents)
        .select(*cell_keys, DOCUMENT_ID, "is_mortgage")
        .distinct()
        .groupBy(cell_keys)
        .agg(
            F.count_if(~F.col("is_mortgage")).alias("deeds"),
            F.count_if("is_mortgage").alias("mortgages"),
        )
    )
    return lot_counts.join(document_counts, cell_keys)


@job
def ownership_map_points(
    spark: SparkSession,
    data_dir: str,
    street_pattern: str = EXAMPLE_STREET,
    street_number: str = EXAMPLE_NUMBER,
    borough: int = EXAMPLE_BOROUGH,
    ignore_blank: bool = False,
) -> DataFrame:
    """Return map points for the deeds linked to the owner of an address."""
    return as_points(
        deep_ownership(
            spark, data_dir, street_pattern, street_number, borough, ignore_blank
        )
    )


@job
def document_map_points(
    spark: SparkSession,
    data_dir: str,
    doc_type: str = MORTGAGE,
    first_day: date = date(2013, 1, 1),
    last_day: date = date(2013, 2, 1),
    name: str = EXAMPLE_NAME,
) -> DataFrame:
    """Return map points for documents matching a type, recording period and party name."""
    return as_points(
        document_search(spark, data_dir, doc_type, first_day, last_day, name)
    )


@job
def tax_lot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the longitude and latitude of each tax lot so that any result can be mapped."""
    lots = (
        read_table(spark, data_dir, "tax_lots")
        .select(*TAX_LOT_KEYS, "xcoord", "ycoord")
        .distinct()
    )
    return as_points(lots, "xcoord", "ycoord").select(*lots.columns, "lon", "lat")


@job
def map_grid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deeds and mortgages per grid cell at three zoom levels, for dense maps."""
    return count_per_cell(
        read_records(spark, data_dir), read_table(spark, data_dir, "tax_lots")
    )
