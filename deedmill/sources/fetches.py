"""Storage for fetched lines, partitioned by fetch date so each day is replaced independently."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from deedmill.sources.locations import Location
from deedmill.sources.schemas import LANDED_LINES
from deedmill.sources.store import Output

_DAY_PREFIX = "fetched_on="
# Hive-style folder names let Spark discover fetch date, edition and file name as partition columns.
PARTITIONED_LINES_SCHEMA = StructType(list(LANDED_LINES)).add("edition", "string")


class _DayPartition(Output):
    edition_prefix = "edition="


@dataclass(frozen=True)
class StoredFetches:
    """Fetched lines partitioned by date and file name, so reading one file prunes the rest."""

    folder: Location

    def days(self) -> list[Output]:
        """Return the fully written day partitions, oldest first."""
        names = (name for name in self.folder.names() if name.startswith(_DAY_PREFIX))
        return [
            partition
            for name in names
            if (partition := _DayPartition(self.folder / name)).exists()
        ]

    def replace_day(self, day: date, lines: DataFrame) -> None:
        """Replace a day's partition with ``lines`` (``file_name``, ``line_no``, ``line_text``)."""
        with _DayPartition(self.folder / f"{_DAY_PREFIX}{day}").new_edition() as folder:
            sorted_lines = lines.sortWithinPartitions("file_name", "line_no")
            sorted_lines.write.partitionBy("file_name").parquet(folder.path)

    def read(self) -> DataFrame:
        """Read the latest edition of every day partition."""
        reader = self.folder.spark.read.schema(PARTITIONED_LINES_SCHEMA).option(
            "basePath", self.folder.path
        )
        lines = reader.parquet(
            *(partition.newest().folder.path for partition in self.days())
        )
        return lines.select(LANDED_LINES.names)
