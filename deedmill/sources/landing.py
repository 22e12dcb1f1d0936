"""Landing layer that exposes fetched files as a table of raw physical lines.

Cleaning and quarantine run before CSV parsing, so all ingestion starts from rows of
``file_name``, ``fetched_on``, ``line_no`` and ``line_text``.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedmill.operators.skew import repartition_by_keys
from deedmill.sources.locations import Location
from deedmill.sources.schemas import RECORD_GROUPS
from deedmill.sources.scratch import materialize
from deedmill.sources.tables import read_table

EXPORT_GROUPS = (*RECORD_GROUPS, "code")
HEADER_LINE = 1

_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LINES_PER_PART = 100_000


def in_groups(groups: Iterable[str]) -> Column:
    """Return a predicate matching lines from files under any of the given top-level folders."""
    return reduce(or_, (F.col("file_name").startswith(f"{group}/") for group in groups))


def is_header() -> Column:
    """Return a predicate matching the first line of each file."""
    return F.col("line_no") == HEADER_LINE


@dataclass(frozen=True)
class Landing:
    """Raw lines from all fetches, with a small cached listing of files by fetch date."""

    lines: DataFrame

    @cached_property
    def _listing(self) -> list[tuple[date, str]]:
        return sorted(
            map(
                tuple, self.lines.select("fetched_on", "file_name").distinct().collect()
            )
        )

    def fetches(self, groups: Sequence[str] = EXPORT_GROUPS) -> dict[date, list[str]]:
        """Return the file names in the given groups, keyed by fetch date, oldest first."""
        prefixes = tuple(f"{group}/" for group in groups)
        files_by_day: dict[date, list[str]] = {}
        for day, file_name in self._listing:
            if file_name.startswith(prefixes):
                files_by_day.setdefault(day, []).append(file_name)
        return files_by_day

    def file(self, day: date, file_name: str) -> DataFrame:
        """Return the lines of ``file_name`` as fetched on ``day``."""
        return self.lines.filter(
            (F.col("fetched_on") == day) & (F.col("file_name") == file_name)
        )

    def file_names(self, pattern: str) -> dict[str, date]:
        """Map each file name that fully matches the regex ``pattern`` to its latest fetch date."""
        return {
            name: day
            for day, name in self._listing
            if re.fullmatch(pattern, name, re.DOTALL)
        }

    def newest(self, pattern: str) -> DataFrame:
        """Return lines from the latest fetch of each file whose name fully matches ``pattern``."""
        latest_days = self.file_names(pattern)
        predicate = F.lit(False)
        for day in sorted(set(latest_days.values())):
            names = [name for name in latest_days if latest_days[name] == day]
            predicate |= (F.col("fetched_on") == day) & F.col("file_name").isin(names)
        return self.lines.filter(predicate)


def read_landing(spark: SparkSession, data_dir: str) -> Landing:
    """Read the ``landed_lines`` table from ``data_dir``."""
    return Landing(read_table(spark, data_dir, "landed_lines"))


def fetched_days(fetch_root: Location) -> list[date]:
    """Return the dates that have a ``YYYY-MM-DD`` subfolder under ``fetch_root``."""
    return [
        date.fromisoformat(name)
        for name in fetch_root.names()
        if re.fullmatch(_DAY, name)
    ]


def read_fetched_files(fetch_root: Location, day: date) -> DataFrame:
    """Read one day's plain or gzipped files as ``file_name``, ``line_no`` and ``line_text``.

    Each file is decoded once: plain files in parallel splits, gzipped files in a single task as
    gzip is not splittable. Lines are numbered from 1 using the line counts of preceding splits,
    then repartitioned in contiguous chunks to parallelize downstream work on large files.
    """
    raw_lines = fetch_root.spark.read.text(
        (fetch_root / str(day)).path, recursiveFileLookup=True
    )
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        raw_lines.select(
            *(F.col("_metadata")[name].alias(name) for name in split_keys),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    relative_path = F.regexp_extract("file_path", rf".*/{day}/(.+?)(?:\.gz)?$", 1)
    file_name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy(file_name).orderBy(split_keys)
    )
    split_offsets = (
        lines.groupBy(split_keys)
        .agg(F.max("serial").alias("last_serial"), F.count("*").alias("lines"))
        .withColumns(
            {"file_name": file_name, "shift": cumulative_lines - F.col("last_serial")}
        )
    )
    numbered = lines.join(materialize(split_offsets), split_keys).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )
    return repartition_by_keys(
        numbered, "file_name", F.floor(F.col("line_no") / _LINES_PER_PART)
    )
