"""Mix sources to target weights with exact word counts, using only DataFrame functions.

Each document gets a pseudo-random sort key, and each source is sampled in key order for as many
epochs as its word budget requires. A distributed prefix sum finds the cutoff: the keys are uniform,
so their leading bits split a source of any size into balanced hash ranges without a sampling pass.
Each range is sorted and summed independently, then offset by the total of the preceding ranges.

When building the mix, order matters only in the one range per source that contains the cutoff.
Only the texts in that range are shuffled; all others are replicated within their partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedmill.llm.joins import materialize_lookup
from deedmill.llm.texts import text_or_empty
from deedmill.operators.frames import first_per_group
from deedmill.operators.skew import get_shuffle_partitions
from deedmill.sources.scratch import materialize

_RANGES_PER_PARTITION = 4


@dataclass(frozen=True)
class Mixture:
    """Configuration for a source mix.

    Attributes:
        weights: A mapping of source name to weight, where missing sources get zero; or a list of
            weights assigned round-robin to the sources in code point order, nulls last.
        total: The size of the mix, as a multiple of the corpus size.
        max_epochs: The maximum number of passes over a source. Any shortfall is redistributed to
            the others by weight; the mix is smaller than ``total`` only if all are exhausted.
        seed: Random seed for the document order within each source.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute the number of words to sample from each document, summed over all epochs.

    Returns one row per input row: ``key``, ``size`` (word count), ``source_size``, the source's
    ``target``, ``taken`` and ``source``; other columns are ignored. Per source, ``taken`` sums to
    the rounded target. Null text has zero words, null is a valid source, and duplicate rows count
    as separate documents. The result does not depend on how the input is partitioned.
    """
    bucketed_df = _with_hash_range(
        materialize(
            _with_word_counts(docs, mixture.seed, key, text, source).drop("row")
        )
    )
    return _with_sampled_words(
        bucketed_df.join(
            _compute_range_offsets(bucketed_df, mixture), ["source", "range"]
        )
    ).select(
        F.col("id").alias(key),
        *("size", "source_size", "target", "taken"),
        F.col("source.name").alias(source),
    )


def mix(
    docs: DataFrame,
    mixture: Mixture,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Build the mix described by ``plan_mix``, keeping all columns of ``docs`` regardless of name.

    Each document appears once per epoch that samples it; documents with no words are dropped. In
    each source, the copy that crosses the word budget is truncated after its last sampled word.
    """
    content = F.col("row")[text]
    bucketed_df = _with_hash_range(
        _with_word_counts(docs, mixture.seed, key, text, source)
    )
    last_epoch_ranges = _compute_range_offsets(bucketed_df, mixture).filter(
        F.col("range_start") <= F.col("last_epoch")
    )
    cutoff_ranges = first_per_group(last_epoch_ranges, ["source"], [F.desc("range")])
    joined_df = bucketed_df.join(
        materialize_lookup(cutoff_ranges.withColumnRenamed("range", "last_range")),
        "source",
    )
    in_last_range = F.col("range") == F.col("last_range")
    epochs = F.col("whole_epochs") + (F.col("range") < F.col("last_range")).cast("long")
    untruncated_df = joined_df.filter(~in_last_range).withColumn(
        "taken", epochs * F.col("size")
    )
    plan_df = untruncated_df.unionByName(
        _with_sampled_words(joined_df.filter(in_last_range))
    )

    replicated_df = plan_df.filter(F.col("taken") > 0).select(
        "row",
        "size",
        F.explode(F.sequence("taken", F.lit(1), -F.col("size"))).alias("wanted"),
    )
    prefix_pattern = F.format_string(r"^(?:\s*+\S++){%d}+", "wanted")
    truncated_text = F.when(
        F.col("wanted") < F.col("size"), F.regexp_substr(content, prefix_pattern)
    )
    return replicated_df.select(
        F.col("row")
        .withField(f"`{text}`", truncated_text.otherwise(content))
        .alias("row")
    ).select("row.*")


def _with_word_counts(
    docs: DataFrame, seed: int, key: str, text: str, source: str
) -> DataFrame:
    # Wrap the source in a struct to make it a null-safe join key.
    return docs.select(
        F.struct("*").alias("row"),
        F.col(key).alias("id"),
        F.struct(F.col(source).cast("string").alias("name")).alias("source"),
        F.regexp_count(text_or_empty(text), F.lit(r"\S++")).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), key, text).alias("order"),
    )


def _with_hash_range(df: DataFrame) -> DataFrame:
    range_bits = (_RANGES_PER_PARTITION * get_shuffle_partitions(df)).bit_length()
    return df.withColumn("range", F.shiftright("order", 64 - range_bits))


def _compute_range_offsets(bucketed_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the starting word offset and the source's ``target`` for each source and range.

    The rounded target is split into ``whole_epochs`` plus a remainder of ``last_epoch`` words.
    """
    range_sizes = materialize(
        bucketed_df.groupBy("source", "range").agg(F.sum("size").alias("size"))
    )
    source_sizes = range_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    budgets = _with_targets(source_sizes, mixture).withColumns(
        {
            "whole_epochs": F.call_function("div", budget, epoch_size),
            "last_epoch": budget % epoch_size,
        }
    )
    range_start = _exclusive_running_sum("size", ["source"], ["range"]).alias(
        "range_start"
    )
    return range_sizes.select("source", "range", range_start).join(budgets, "source")


def _with_sampled_words(bucketed_df: DataFrame) -> DataFrame:
    word_offset = F.col("range_start") + _exclusive_running_sum(
        "size", ["source", "range"], ["order", "id"]
    )
    last_epoch_words = F.least(
        F.greatest(F.col("last_epoch") - word_offset, F.lit(0)), F.col("size")
    )
    return bucketed_df.withColumn(
        "taken", F.col("whole_epochs") * F.col("size") + last_epoch_words
    )


def _with_targets(source_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate the word budget across sources by water-filling. Expects one row per source.

    Each source gets ``min(limit, level * weight)``, and sources saturate in order of
    ``limit / weight``. Each source gives a candidate level by assuming that exactly those before it
    are saturated. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    global_window = Window.partitionBy()
    weighted_df = source_sizes.withColumns(
        {
            "weight": _source_weight(mixture.weights),
            "limit": F.col("source_size") * float(mixture.max_epochs),
        }
    )
    saturation_order = [F.try_divide("limit", "weight").asc_nulls_last(), "source"]
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_running_sum(
        "weight", [], saturation_order
    )
    total_budget = F.sum("source_size").over(global_window) * float(mixture.total)
    level = F.try_divide(
        total_budget - _exclusive_running_sum("limit", [], saturation_order),
        remaining_weight,
    )
    levels_df = weighted_df.withColumn(
        "level", F.when(F.col("weight") > 0, level).otherwise(0.0)
    )
    target = F.least("limit", F.max("level").over(global_window) * F.col("weight"))
    return levels_df.select("source", "source_size", target.alias("target"))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        named_weights = {
            source: weight for source, weight in weights.items() if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit([float(weight) for weight in named_weights.values()]).cast(
                "array<double>"
            ),
        )
        null_source_weight = F.when(name.isNull(), float(weights.get(None, 0)))
        return F.coalesce(
            F.try_element_at(weight_map, name), null_source_weight, F.lit(0.0)
        )
    source_index = F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _exclusive_running_sum(
    value_col: str, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))
