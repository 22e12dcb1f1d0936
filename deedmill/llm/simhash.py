"""Near-duplicate detection with SimHash and an exact Hamming distance search.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least
one segment differs by at most one bit. Each segment is therefore indexed once per bit, with that
bit as a wildcard. Similar fingerprints then share a variant and can be found with an equi-join and
a bit count. The segments are long enough to keep random collisions rare among billions of texts.

Fingerprints are deduplicated before indexing. To avoid pairwise comparison in oversized buckets,
those buckets are split by rebuilding the index on the bits outside their shared segment.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmill.llm.joins import (
    materialize_lookup,
    join_annotations,
    with_duplicate_groups,
)
from deedmill.llm.texts import limit_batch_bytes, text_or_empty
from deedmill.operators.frames import first_per_group, union_all
from deedmill.operators.skew import repartition_by_keys
from deedmill.sources.scratch import materialize, materialize_with_count

FINGERPRINT_BITS = 64
SEED = 42
BUCKET_SPLIT_THRESHOLD = 2_000

_MIN_BITS_TO_SPLIT = 8
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is set if it is
    set in the XXH64 of more than half the shingles, including duplicates. A text shorter than a
    shingle is treated as one shingle. Null and blank texts have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        simhash = partial(_compute_simhash, shingle_words=shingle_words)
        return pa.array([simhash(value.as_py()) for value in texts], pa.int64())

    return F.arrow_udf(compute_fingerprints, "long")(text_or_empty(text).cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group documents into connected components of similar fingerprints.

    Returns one row per input row with ``key``, ``fingerprint``, ``component_id`` (the group's
    minimum key, null only if all its keys are null) and ``group_size``. Other columns are ignored.
    Null and empty texts are matched like any other, and duplicate rows share a group.
    """
    groups = _cluster_by_fingerprint(docs, shingle_words, max_distance, key, text)
    return groups.select(
        F.col("id").alias(key), "fingerprint", "component_id", "group_size"
    )


def drop_near_copies(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all input columns regardless of name.

    The row with the smallest key is kept, with nulls last. Ties are broken by the smallest text.
    """
    groups = _cluster_by_fingerprint(docs, shingle_words, max_distance, key, text)
    duplicates = (
        groups.filter(F.col("group_size") > 1)
        .select("identity", "component")
        .distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), _row_id(key, text))
    annotated = join_annotations(keyed_docs, duplicates, "identity")
    is_unique = F.col("component").isNull()
    sort_order = [F.col("row")[key].asc_nulls_last(), F.col("row")[text]]
    deduplicated = first_per_group(
        annotated.filter(~is_unique), ["component"], sort_order
    )
    return annotated.filter(is_unique).unionByName(deduplicated).select("row.*")


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    split_threshold: int = BUCKET_SPLIT_THRESHOLD,
) -> DataFrame:
    """Find all pairs ``a < b`` of ``fingerprint`` values within Hamming distance ``max_distance``.

    The result may contain duplicate pairs. Buckets with more than ``split_threshold`` fingerprints
    are split further; the threshold does not affect which pairs are found.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    num_segments = max_distance // 2 + 1
    width = FINGERPRINT_BITS
    pending = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumns(
            {
                "bucket": F.lit(0),
                "rest": F.col("fingerprint"),
                "budget": F.lit(max_distance),
                "side": F.lit(None).cast("byte"),
            }
        )
    )
    pair_dfs = []
    while True:
        variants = _expand_bucket_variants(
            repartition_by_keys(pending, "bucket", "rest"), width, num_segments
        )
        width -= width // num_segments
        can_split = width >= max(_MIN_BITS_TO_SPLIT, num_segments)
        should_split = (F.col("members") > split_threshold) & F.lit(can_split)
        candidates, num_to_split = materialize_with_count(
            variants.join(
                materialize_lookup(_find_candidate_buckets(variants)), "bucket"
            ),
            should_split,
        )
        pair_dfs.append(_verify_pairs(candidates.filter(~should_split), max_distance))
        if not num_to_split:
            return union_all(pair_dfs)
        pending = candidates.filter(should_split).select(pending.columns)


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, key: str, text: str
) -> DataFrame:
    limit_batch_bytes(docs.sparkSession)
    hashed = materialize(
        docs.select(
            F.col(key).alias("id"),
            _row_id(key, text),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    return with_duplicate_groups(
        hashed, "fingerprint", find_hamming_pairs(hashed, max_distance)
    )


def _row_id(key: str, text: str) -> Column:
    """Build a join key from ``key`` and the text hash, since ``key`` may be null or non-unique."""
    digest = F.xxhash64(text_or_empty(text))
    return F.struct(F.col(key).alias("id"), digest.alias("digest")).alias("identity")


def _expand_bucket_variants(df: DataFrame, width: int, max_segments: int) -> DataFrame:
    """Explode each row into one new bucket per bit of ``rest``, the ``width`` unmatched bits.

    Rows with an identical segment would share all its variants, so they are compared only in the
    first. The other variants match rows that differ in the wildcard bit. This subtracts one from
    their distance ``budget`` and gives them opposite ``side`` values in the bucket and all its
    sub-buckets.
    """
    masks = F.array(*_wildcard_masks(width, max_segments))
    for num_segments in (
        range(max_segments - 1, 0, -1) if width < FINGERPRINT_BITS else ()
    ):
        coarser_masks = F.array(*_wildcard_masks(width, num_segments))
        masks = F.when(F.col("budget") < 2 * num_segments, coarser_masks).otherwise(
            masks
        )

    rest = F.col("rest")
    differing_bit = F.when(~F.col("is_first"), F.getbit(rest, F.col("position")))
    side = F.coalesce("side", differing_bit)
    signature = [
        "position",
        rest.bitwiseAND(F.col("fixed")),
        differing_bit.bitwiseXOR(side),
    ]
    shifted_bits = F.call_function(
        "shiftrightunsigned", rest.bitwiseAND(F.col("above")), "length"
    )
    variants = df.select("*", F.inline(masks)).select(
        "fingerprint",
        F.xxhash64("bucket", *signature).alias("bucket"),
        rest.bitwiseAND(F.col("below")).bitwiseOR(shifted_bits).alias("rest"),
        (F.col("budget") - differing_bit.isNotNull().cast("int")).alias("budget"),
        side.alias("side"),
    )
    return variants.filter(F.col("budget") >= 0)


def _wildcard_masks(width: int, num_segments: int) -> Iterator[Column]:
    """For each bit, yield masks for the rest of its segment and the lower and higher segments."""
    for low, high in pairwise(
        width * i // num_segments for i in range(num_segments + 1)
    ):
        for position in range(low, high):
            yield F.struct(
                F.lit(position).alias("position"),
                F.lit(position == low).alias("is_first"),
                F.lit(high - low).alias("length"),
                _mask_literal((1 << high) - (1 << low) - (1 << position)).alias(
                    "fixed"
                ),
                _mask_literal((1 << low) - 1).alias("below"),
                _mask_literal((1 << width) - (1 << high)).alias("above"),
            )


def _mask_literal(mask: int) -> Column:
    return F.lit(mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)).cast(
        "long"
    )


def _find_candidate_buckets(variants: DataFrame) -> DataFrame:
    """Return the buckets that contain at least one candidate pair, with their sizes."""
    has_pairs = F.bool_or(F.col("side").isNull()) | (F.min("side") != F.max("side"))
    sizes = variants.groupBy("bucket").agg(
        F.count("*").alias("members"), has_pairs.alias("pairs")
    )
    return sizes.filter((F.col("members") > 1) & F.col("pairs")).drop("pairs")


def _verify_pairs(candidates: DataFrame, max_distance: int) -> DataFrame:
    a = F.col("a.fingerprint")
    b = F.col("b.fingerprint")
    should_compare = F.col("a.side").isNull() | (F.col("a.side") != F.col("b.side"))
    is_match = (a < b) & should_compare & (F.bit_count(a.bitwiseXOR(b)) <= max_distance)
    pairs = candidates.alias("a").join(candidates.alias("b"), "bucket").filter(is_match)
    return pairs.select(a.alias("a"), b.alias("b"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(length)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_hashes = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_hashes += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_hashes).tobytes(), "big", signed=True
    )
