"""Helpers for ``timestamp_ntz`` columns that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def epoch_day(col_name: str) -> Column:
    """Convert a timestamp column to the number of days since 1970-01-01."""
    return F.unix_date(F.col(col_name).cast("date"))


def format_timestamp(col_name: str) -> Column:
    """Format a timestamp column as ``YYYY-MM-DD HH:MM:SS.ffffff``.

    Avoids ``date_format``, which converts via the session time zone and shifts times in a DST gap.
    """
    text = F.col(col_name).cast("string")
    with_dot = F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".")))
    return F.rpad(with_dot, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")


def format_month(col_name: str) -> Column:
    """Format a timestamp column as ``YYYY-MM``."""
    return F.substring_index(F.col(col_name).cast("string"), "-", 2)
