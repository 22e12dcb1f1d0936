"""Near-duplicate vector detection by cosine similarity, using int8 quantisation.

Each distinct vector is L2-normalized and quantised to int8, and stored with the norm ``e`` of its
quantisation error. By the Cauchy-Schwarz inequality, the dot product of two quantised vectors is
within ``e1 + e2 + e1 * e2`` of their true cosine similarity.

The quantised vectors are hash-partitioned into blocks. Each pair of blocks forms a tile that a
single task multiplies. The error bound resolves nearly all pairs in this first pass. Only the
vectors of unresolved pairs are shuffled to the tile again, in full precision, and only those pairs
are recomputed.

A tile returns link counts and a spanning forest instead of pairs, so even a very large cluster
yields no more rows than it has members. The search is exhaustive: its cost is quadratic in the
number of distinct vectors and evenly distributed across tiles.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmill.llm.joins import with_duplicate_groups
from deedmill.operators.skew import get_shuffle_partitions, repartition_by_keys
from deedmill.sources.scratch import materialize, materialize_with_count

BLOCK_ROWS = 8_192

_MIN_BLOCK_ROWS = 1_024
_TILE_KEYS = ("dimensions", "low", "high")
_TILE_RESULT_SCHEMA = (
    "low int, high int, node long, root long, links long, is_open boolean"
)
_MAX_QUANTISED_VALUE = 127
# Up to this dimension, int8 dot products stay below 2**24 and are therefore exact in float32.
_MAX_EXACT_FLOAT32_DIMS = (1 << 24) // _MAX_QUANTISED_VALUE**2
_ROUNDING_TOLERANCE = 1e-6
_CELLS_PER_BATCH = 1 << 20


def group_similar_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.9,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link pairs with float64 cosine similarity >= ``threshold`` and find connected components.

    Returns one row per input row: ``key``, ``n_links`` (number of other rows directly linked),
    ``component_id`` (smallest key in the component) and ``kept`` (whether the key equals
    ``component_id``). Other input columns are ignored. Vectors that are null, empty or zero, or
    contain a null or non-finite element, are never linked, nor are vectors of different dimensions.
    Duplicate rows count as separate vectors linked to each other. A null key is the smallest only
    if its component has no non-null key.

    ``block_rows`` bounds the tile size. Each vector is shuffled once per block, so for large inputs
    use the largest blocks that fit in task memory.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    df = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    is_valid = _is_valid_vector(F.col("vector"))

    distinct_df = (
        df.filter(is_valid).groupBy("vector").agg(F.count("*").alias("copies"))
    )
    quantised = F.arrow_udf(_quantise, "codes binary, scale double, error double")(
        "vector"
    )
    nodes_df, num_nodes = materialize_with_count(
        distinct_df.select("*", quantised.alias("rounded")).select(
            F.monotonically_increasing_id().alias("node"),
            F.size("vector").alias("dimensions"),
            *("vector", "copies", "rounded.*"),
        )
    )
    min_blocks = min(
        math.isqrt(2 * get_shuffle_partitions(nodes_df)), num_nodes // _MIN_BLOCK_ROWS
    )
    num_blocks = max(1, min_blocks, math.ceil(num_nodes / block_rows))
    matches_df = _search_tiles(nodes_df, num_blocks, threshold)

    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    degrees_df = nodes_df.join(link_counts_df, "node", "left").select(
        "vector",
        "node",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    valid_df = df.filter(is_valid).join(degrees_df, "vector").drop("vector")
    components_df = with_duplicate_groups(
        valid_df, "node", matches_df.select("node", "root")
    )
    invalid_df = df.filter(~is_valid).select("id", F.lit(0).cast("long"), "id")
    return (
        components_df.select("id", "n_links", "component_id")
        .union(invalid_df)
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
        .withColumnRenamed("id", key)
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search_tiles(nodes_df: DataFrame, num_blocks: int, threshold: float) -> DataFrame:
    """Return each linked vector's link count (``links``) and component ``root`` per tile."""

    def search(df: DataFrame) -> DataFrame:
        tiles = repartition_by_keys(df, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        return tiles.applyInArrow(
            lambda tile: _search_tile(tile, threshold), _TILE_RESULT_SCHEMA
        )

    nodes_df = nodes_df.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(num_blocks)).cast("int")
    )
    replicated_df = nodes_df.drop("vector").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    tile_cols = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    first_pass_df, num_unresolved = materialize_with_count(
        search(replicated_df.withColumns(tile_cols).drop("other")), F.col("is_open")
    )
    if not num_unresolved:
        return first_pass_df
    unresolved_df = (
        first_pass_df.filter("is_open")
        .select("low", "high", "node")
        .join(nodes_df, "node")
    )
    return first_pass_df.unionByName(materialize(search(unresolved_df)))


def _quantise(vectors: pa.Array) -> pa.Array:
    lengths = vectors.value_lengths().to_numpy()
    codes = np.empty(len(vectors), object)
    scales = np.empty(len(vectors))
    errors = np.empty(len(vectors))
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        matrix = _to_scaled_matrix(vectors.take(indices))
        normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        scale = np.abs(normalized).max(axis=1, keepdims=True) / _MAX_QUANTISED_VALUE
        quantised = np.rint(normalized / scale)
        for index, code in zip(indices, quantised.astype(np.int8)):
            codes[index] = code.tobytes()
        scales[indices] = scale[:, 0]
        errors[indices] = np.linalg.norm(normalized - quantised * scale, axis=1)
    columns = [pa.array(codes, pa.binary()), pa.array(scales), pa.array(errors)]
    return pa.StructArray.from_arrays(columns, ["codes", "scale", "error"])


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _search_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Link pairs confirmed by the error bound or, given full vectors, verify unresolved pairs."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    full_vectors = (
        _to_scaled_matrix(tile["vector"].combine_chunks())
        if "vector" in tile.column_names
        else None
    )
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    is_unresolved = np.zeros(len(nodes), bool)

    for left, right, is_confirmed in _iter_candidate_pairs(tile, threshold):
        is_match = is_confirmed
        needs_check = ~is_confirmed
        if full_vectors is None:
            is_unresolved[left[needs_check]] = is_unresolved[right[needs_check]] = True
        else:
            left = left[needs_check]
            right = right[needs_check]
            is_match = _cosine_similarities(full_vectors, left, right) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = _union_components(roots, left, right)

    result = {
        "low": tile["low"],
        "high": tile["high"],
        "node": nodes,
        "root": nodes[roots],
    }
    return pa.table(result | {"links": link_counts, "is_open": is_unresolved}).filter(
        is_unresolved | (link_counts > 0)
    )


def _iter_candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of row pairs that may meet the threshold, with a mask of confirmed matches."""
    dimensions, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
    scale = tile["scale"].to_numpy()
    error = tile["error"].to_numpy()
    exact_dtype = np.float32 if dimensions <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    codes = np.frombuffer(b"".join(tile["codes"].to_pylist()), np.int8).reshape(
        -1, dimensions
    )
    codes = codes.astype(exact_dtype)
    column_scale = scale.astype(exact_dtype)
    # Prefilter each row using the tile's maximum error to avoid computing a bound for every pair.
    max_bound = _error_bound(error, error.max()) + _ROUNDING_TOLERANCE
    cutoff = ((threshold - max_bound) / scale).astype(exact_dtype)

    num_left_rows = int(np.count_nonzero(tile["block"].to_numpy() == low))
    batch_size = max(1, _CELLS_PER_BATCH // len(codes))
    for row_start in range(0, num_left_rows, batch_size):
        batch = slice(row_start, min(row_start + batch_size, num_left_rows))
        col_start = row_start if low == high else num_left_rows
        products = codes[batch] @ codes[col_start:].T
        flat_indices = np.flatnonzero(
            products * column_scale[col_start:] >= cutoff[batch, None]
        )
        left, right = np.divmod(flat_indices, max(1, products.shape[1]))
        left, right = left + row_start, right + col_start
        margin = (
            products.ravel()[flat_indices] * (scale[left] * scale[right]) - threshold
        )
        bound = _error_bound(error[left], error[right])
        is_candidate = (left < right) & (margin >= -bound)
        yield left[is_candidate], right[is_candidate], (margin >= bound)[is_candidate]


def _error_bound(left_error: np.ndarray, right_error: np.ndarray) -> np.ndarray:
    return left_error + right_error + left_error * right_error + _ROUNDING_TOLERANCE


def _cosine_similarities(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    similarities = np.empty(len(left))
    batch_size = max(1, _CELLS_PER_BATCH // matrix.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        a, b = matrix[left[batch]], matrix[right[batch]]
        similarities[batch] = np.vecdot(a, b) / np.sqrt(
            np.vecdot(a, a) * np.vecdot(b, b)
        )
    return similarities


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge linked components (union-find). ``roots`` holds each row's lowest connected index."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed_roots := roots[roots]):
            roots = compressed_roots
    return roots
