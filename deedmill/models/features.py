"""Feature engineering helpers that produce non-null model inputs from incomplete records."""

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_size(name: str) -> Column:
    """Return ``ln(1 + value)`` of an area, count or amount, or 0 if it is null or negative."""
    return F.log1p(F.greatest(name, F.lit(0)))


def category(name: str, value: Column | None = None) -> Column:
    """Encode a column or expression as a token like ``zipcode=20103``. Null is its own category."""
    return F.concat_ws("=", F.lit(name), F.col(name) if value is None else value)


def with_features(
    df: DataFrame,
    numeric_features: Sequence[Column],
    tokens: Column | None = None,
    slots: int = 512,
) -> DataFrame:
    """Add a ``features`` vector: numeric features, then ``tokens`` hashed into ``slots`` buckets.

    Feature hashing needs no vocabulary, so it avoids a pass over the data and handles unseen
    values.
    """
    numeric_cols = {
        f"_number_{index}": F.coalesce(feature.cast("double"), F.lit(0.0))
        for index, feature in enumerate(numeric_features)
    }
    prepared = df.withColumns(numeric_cols)
    input_cols = list(numeric_cols)
    if tokens is not None:
        hasher = HashingTF(inputCol="_tokens", outputCol="_hashed", numFeatures=slots)
        prepared = hasher.transform(prepared.withColumn("_tokens", tokens))
        input_cols.append("_hashed")
    assembled = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
        prepared
    )
    return assembled.select(*df.columns, "features")
