"""Read and write CSV for downstream consumers, in a dialect that round-trips losslessly.

Nulls are written as empty fields and empty strings as ``""``. Quotes inside a value are doubled.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from deedmill.sources.locations import Location
from deedmill.sources.store import Output

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, output: Output, *, compression: str = "none") -> Location:
    """Publish ``df`` as CSV part files, each with a header, and return the output folder.

    If ``df`` is sorted, reading the part files in name order preserves the sort order. Array
    columns are serialized as JSON.
    """
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    df = df.withColumns({name: F.to_json(name) for name in array_columns})
    with output.new_edition() as folder:
        df.write.options(**_CSV_OPTIONS).csv(folder.path, compression=compression)
    return folder


def read_csv(folder: Location, schema: StructType) -> DataFrame:
    """Read plain or compressed CSV in this dialect, failing on rows that violate the schema."""
    # Spark reads values equal to nullValue as null, which by default includes quoted empty strings.
    null_sentinel = uuid.uuid4().hex
    return folder.spark.read.options(**_CSV_OPTIONS).csv(
        folder.path,
        schema=schema,
        multiLine=True,
        nullValue=null_sentinel,
        mode="FAILFAST",
    )
