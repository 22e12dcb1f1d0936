"""An exact similarity self-join of values, using the Jaccard similarity of their token sets.

Three filters avoid an all-pairs comparison without introducing false negatives:

* Prefix filter (Bayardo, Ma and Srikant, 2007). With tokens ordered from rare to common, two
  similar sets share a token in their prefixes, so only sets in the same token bucket are compared.
* Adaptive prefix filter (Wang, Li and Feng, 2012). Slightly longer prefixes must share a second
  token, then a third. Oversized buckets are therefore split repeatedly by the next shared token,
  as long as the comparisons saved outweigh the added replication.
* Bitmap filter (Sandes, Teodoro and Melo, 2020). A few words of hashed bits give a lower bound on
  the symmetric difference of two sets, which prunes nearly all remaining candidates before they
  are shuffled. Large sets would saturate those words, so they also get a wide bitmap and separate
  buckets.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmill.operators.frames import with_pushdown_barrier
from deedmill.operators.skew import get_shuffle_partitions, repartition_by_keys
from deedmill.sources.scratch import materialize, materialize_with_metrics

BUCKET_SIZE = 500
MAX_SHARED_TOKENS = 5

_BITMAP_WORDS = ("bits_0", "bits_1")
_WIDE_BITMAP_WORDS = 16
_LARGE_SET_THRESHOLD = 64
_MAX_BROADCAST_BUCKETS = 1_000_000
_ENTRIES_PER_TASK = 2_000_000
_PAIRS_PER_BATCH = 1 << 15
_HISTOGRAM_SLOTS = 16_384
_ROUNDING_TOLERANCE = 1e-9


def find_similar_pairs(
    values: DataFrame,
    tokenize: Callable[[Column], Column],
    threshold: float,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs of distinct values ``a`` < ``b`` with ``similarity`` >= ``threshold``.

    ``values`` has a single column, and ``tokenize`` maps a value to an array of distinct tokens. A
    bucket is split if it needs more than ``bucket_size`` comparisons per entry that the split would
    produce. Buckets still oversized after ``MAX_SHARED_TOKENS`` tokens are salted across tasks.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    entries = _bucket_by_size(
        _build_ordered_token_sets(values.toDF("value"), tokenize, threshold), threshold
    )
    entries = entries.withColumns({"skipped": F.lit(0), "ways": F.lit(1)})
    num_partitions = get_shuffle_partitions(values)
    num_copies = 0
    # Materialize only the oversized buckets. Entries are cheaper to recompute than to write.
    for num_shared in range(MAX_SHARED_TOKENS):
        entries = _split_buckets(entries, num_shared, threshold)
        oversized, metrics = materialize_with_metrics(
            _find_oversized_buckets(
                entries.filter("ways IS NOT NULL"), threshold, bucket_size
            ),
            buckets=F.count("*"),
            copies=F.sum("copies"),
        )
        if not metrics["buckets"]:
            entries = entries.withColumn("ways", F.lit(1))
            break
        num_copies += metrics["copies"]
        oversized = oversized.select(
            "bucket", F.least("ways", F.lit(num_partitions)).alias("ways")
        )
        if metrics["buckets"] <= _MAX_BROADCAST_BUCKETS:
            entries = entries.drop("ways").join(
                F.broadcast(oversized), "bucket", "left"
            )
        else:
            entries = materialize(
                entries.drop("ways").join(oversized, "bucket", "left")
            )

    candidates = _find_candidate_pairs(
        entries, threshold, max(num_partitions, num_copies // _ENTRIES_PER_TASK)
    )
    pairs = repartition_by_keys(candidates, "a", "b").distinct()
    for side in ("a", "b"):
        pairs = with_pushdown_barrier(pairs, f"tokens_{side}", tokenize(F.col(side)))
    pairs = with_pushdown_barrier(
        pairs, "common", F.size(F.array_intersect("tokens_a", "tokens_b"))
    )
    similarity = F.col("common") / (
        F.size("tokens_a") + F.size("tokens_b") - F.col("common")
    )
    return pairs.filter(similarity >= threshold).select(
        "a", "b", similarity.alias("similarity")
    )


def _build_ordered_token_sets(
    values: DataFrame, tokenize: Callable[[Column], Column], threshold: float
) -> DataFrame:
    """Return each value with its hashed token prefix (rarest first), token count and bitmaps.

    Any consistent token order yields the same pairs, so approximate frequencies are enough. They
    come from a fixed-size histogram, which avoids joining and regrouping every token.
    """
    tokens = F.transform(tokenize(F.col("value")), lambda token: F.xxhash64(token))
    hashed = materialize(
        repartition_by_keys(values.distinct(), "value").select(
            "value", tokens.alias("tokens")
        )
    )
    frequency_sql = _log_frequency_sql(hashed)

    sort_keys_sql = f"transform(tokens, token -> shiftleft({frequency_sql}, 56) | shiftrightunsigned(token, 8))"
    prefix = F.slice(
        F.sort_array(F.expr(sort_keys_sql)),
        1,
        _max_missing_tokens(threshold) + MAX_SHARED_TOKENS,
    )
    narrow_bitmap = (
        word.alias(name)
        for word, name in zip(_build_bitmap(len(_BITMAP_WORDS)), _BITMAP_WORDS)
    )
    wide_bitmap = F.when(
        F.col("size") >= _LARGE_SET_THRESHOLD,
        F.array(*_build_bitmap(_WIDE_BITMAP_WORDS)),
    )
    token_sets = hashed.withColumn("size", F.size("tokens")).filter("size > 0")
    return materialize(
        token_sets.select(
            "value",
            prefix.alias("tokens"),
            "size",
            *narrow_bitmap,
            wide_bitmap.alias("wide"),
        )
    )


def _build_bitmap(num_words: int) -> list[Column]:
    """Return the 64-bit words of a bitmap in which each of the hashed ``tokens`` flips one bit."""
    bit_index = f"int(pmod(token, {64 * num_words}))"
    masks = (
        f"shiftleft(bigint({bit_index} div 64 = {word}), {bit_index} % 64)"
        for word in range(num_words)
    )
    return [
        F.expr(f"aggregate(tokens, 0L, (bits, token) -> bits ^ {mask})")
        for mask in masks
    ]


def _log_frequency_sql(hashed: DataFrame) -> str:
    """Return SQL for the approximate log-scaled frequency of a hashed ``token``, always below 128."""
    slot_sql = f"int(pmod(token, {_HISTOGRAM_SLOTS}))"
    histogram = (
        hashed.selectExpr("explode(tokens) AS token").groupBy(F.expr(slot_sql)).count()
    )
    counts = dict(histogram.collect())
    log_counts = ",".join(
        str(int(3 * math.log1p(counts.get(slot, 0))))
        for slot in range(_HISTOGRAM_SLOTS)
    )
    return f"cast(split('{log_counts}', ',') AS array<bigint>)[{slot_sql}]"


def _max_missing_tokens(threshold: float) -> Column:
    """Return the maximum number of a set's tokens that can be missing from a similar set."""
    return F.floor((1 - threshold) * F.col("size") + _ROUNDING_TOLERANCE).cast("int")


def _max_symmetric_difference(total_size: Column, threshold: float) -> Column:
    """Return the maximum symmetric difference of two similar sets, given their combined size."""
    return (1 - threshold) / (1 + threshold) * total_size + _ROUNDING_TOLERANCE


def _can_match_larger_set(threshold: float) -> Column:
    """Check whether an entry has skipped few enough tokens to match a set at least as large."""
    return F.col("skipped") <= _max_symmetric_difference(F.col("size"), threshold)


def _bucket_by_size(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Assign each set an initial ``bucket`` for its size class and each smaller one it can match.

    Splitting replicates a large set many times, so large sets must stay out of the oversized
    buckets of small sets.
    """
    min_size_class, size_class = (
        F.floor(F.log2(F.floor(size / _LARGE_SET_THRESHOLD) + 1))
        for size in (F.col("size") - _max_missing_tokens(threshold), F.col("size"))
    )
    return token_sets.withColumn(
        "bucket", F.explode(F.sequence(min_size_class, size_class))
    )


def _split_buckets(entries: DataFrame, num_shared: int, threshold: float) -> DataFrame:
    """Explode each entry into one sub-bucket per candidate for the next shared token.

    Only oversized buckets have a non-null ``ways``; the others are unchanged. ``skipped`` counts
    the tokens skipped so far, which must be missing from the matching set. Sets in a bucket that
    run out of tokens stay grouped together.
    """
    is_final = F.col("ways").isNull()
    max_skipped = F.when(is_final, F.col("skipped")).otherwise(
        _max_missing_tokens(threshold)
    )
    exploded = entries.withColumn(
        "skipped", F.explode(F.sequence("skipped", max_skipped))
    )
    sub_bucket = F.xxhash64("bucket", F.get("tokens", F.col("skipped") + num_shared))
    return exploded.withColumn(
        "bucket", F.when(is_final, F.col("bucket")).otherwise(sub_bucket)
    )


def _find_oversized_buckets(
    entries: DataFrame, threshold: float, bucket_size: int
) -> DataFrame:
    """Return buckets to split, with post-split entry count (``copies``) and salt count (``ways``)."""
    bucket_costs = entries.groupBy("bucket").agg(
        (F.count("*") * F.count_if(_can_match_larger_set(threshold))).alias(
            "comparisons"
        ),
        F.sum(_max_missing_tokens(threshold) - F.col("skipped") + 1).alias("copies"),
    )
    num_salts = F.ceil(F.col("comparisons") / F.col("copies") / bucket_size)
    return bucket_costs.select("bucket", "copies", num_salts.alias("ways")).filter(
        "ways > 1"
    )


def _find_candidate_pairs(
    entries: DataFrame, threshold: float, num_partitions: int
) -> DataFrame:
    """Return the pairs that share a bucket and pass the size and bitmap filters."""
    num_salts = F.coalesce("ways", F.lit(1)).cast("long")
    salted = entries.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    is_probe = _can_match_larger_set(threshold) & (
        F.pmod(F.xxhash64("value"), num_salts) == F.col("salt")
    )
    block_id = F.hash("bucket", "salt").alias("meeting")
    pairs = (
        salted.select(
            block_id,
            is_probe.alias("is_probe"),
            "value",
            "size",
            *_BITMAP_WORDS,
            "wide",
        )
        .repartition(num_partitions, "meeting")
        .sortWithinPartitions("meeting", F.desc("is_probe"))
        # Arrow writes long runs of null lists much more slowly than empty lists.
        .withColumn("wide", F.coalesce("wide", F.array()))
        .mapInArrow(
            _make_bitmap_filter(threshold),
            entries.selectExpr("value a", "value b").schema,
        )
    )
    return pairs.filter("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _make_bitmap_filter(threshold: float) -> Callable:
    """Build a ``mapInArrow`` function that compares each block's probes with all of its entries.

    A block is a salted bucket, identified by the ``meeting`` column. Input must be sorted by block,
    with probes first. Only one batch and one block's probes are held in memory at a time. The
    function does not require this package to be installed on executors.
    """
    pair_diff_ratio = (1 - threshold) / (1 + threshold) + _ROUNDING_TOLERANCE
    probe_diff_ratio = (1 - threshold) / threshold + _ROUNDING_TOLERANCE

    def find_candidate_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        block_ids, is_probe, sizes, low_bits, high_bits = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("meeting", "is_probe", "size", *_BITMAP_WORDS)
        )
        wide_bitmaps = (
            batch["wide"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, _WIDE_BITMAP_WORDS)
        )
        wide_index = np.cumsum(sizes >= _LARGE_SET_THRESHOLD) - 1
        low_bits = low_bits.view(np.uint64)
        high_bits = high_bits.view(np.uint64)
        max_hamming = np.minimum(probe_diff_ratio * sizes, 255).astype(np.uint8)
        _, starts, counts = np.unique(block_ids, return_index=True, return_counts=True)
        probe_counts = np.add.reduceat(is_probe, starts, dtype=np.int64)
        for start, count, probe_count in np.c_[starts, counts, probe_counts][
            counts > 1
        ].tolist():
            chunk_size = max(1, _PAIRS_PER_BATCH // count)
            block = slice(start, start + count)
            for chunk_start in range(start, start + probe_count, chunk_size):
                probes = (
                    slice(
                        chunk_start, min(chunk_start + chunk_size, start + probe_count)
                    ),
                    None,
                )
                hamming = np.bitwise_count(low_bits[probes] ^ low_bits[block])
                hamming += np.bitwise_count(high_bits[probes] ^ high_bits[block])
                hits = np.flatnonzero(hamming <= max_hamming[probes])
                a = hits // count + chunk_start
                b = hits % count + start
                max_diff = pair_diff_ratio * (sizes[a] + sizes[b])
                min_diff = np.maximum(hamming.ravel()[hits], sizes[b] - sizes[a])
                is_candidate = (
                    (a != b) & (sizes[a] <= sizes[b]) & (min_diff <= max_diff)
                )
                if len(
                    large_pairs := np.flatnonzero(
                        is_candidate & (sizes[a] >= _LARGE_SET_THRESHOLD)
                    )
                ):
                    diff_bits = (
                        wide_bitmaps[wide_index[a[large_pairs]]]
                        ^ wide_bitmaps[wide_index[b[large_pairs]]]
                    )
                    is_candidate[large_pairs] = (
                        np.bitwise_count(diff_bits).sum(axis=1) <= max_diff[large_pairs]
                    )
                if is_candidate.any():
                    yield np.stack([a[is_candidate], b[is_candidate]])

    def build_pair_batch(
        batch: pa.RecordBatch, pair_indices: list[np.ndarray]
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [batch["value"].take(side) for side in np.hstack(pair_indices)], ["a", "b"]
        )

    def apply_bitmap_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover_probes = []
        for batch in filter(len, batches):
            combined = pa.concat_batches([*carryover_probes, batch])
            pair_buffer = []
            num_buffered = 0
            for pair_indices in find_candidate_indices(combined):
                pair_buffer.append(pair_indices)
                if (
                    num_buffered := num_buffered + pair_indices.shape[1]
                ) >= _PAIRS_PER_BATCH:
                    yield build_pair_batch(combined, pair_buffer)
                    pair_buffer, num_buffered = [], 0
            if pair_buffer:
                yield build_pair_batch(combined, pair_buffer)
            block_ids = combined["meeting"].to_numpy()
            last_block = combined.slice(np.searchsorted(block_ids, block_ids[-1]))
            carryover_probes = [last_block.filter(last_block["is_probe"])]

    return apply_bitmap_filter
