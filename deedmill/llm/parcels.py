"""Serialization of integer rows into compact binary payloads, for shuffling many small rows.

A corpus has about as many n-grams as words. As Spark rows they would be several times the size of
the text; sorted, delta-encoded and compressed, they take a few bytes each. Each task serializes its
rows into one payload per shard (the ``parcel`` column), and Spark shuffles the payloads.

Rows are stored in columnar form, as arrays of unsigned integers. Payloads get smaller as the shard
count grows, so every step except compression is vectorized across payloads.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from deedmill.llm.texts import concat_ranges, find_run_starts

PAYLOAD_SCHEMA = "shard long, parcel binary"

# Each payload starts with the base value for its delta encoding.
_ORIGIN_BYTES = 8

Columns = Sequence[np.ndarray]


def serialize_columns(columns: Columns, is_sorted: bool = False) -> bytes:
    """Serialize non-empty columns. ``is_sorted`` means the first column is non-decreasing."""
    return serialize_runs(columns, np.zeros(1, int), is_sorted)[0]


def serialize_runs(
    columns: Columns, starts: np.ndarray, is_sorted: bool = False
) -> list[bytes]:
    """Serialize each run of rows into a payload. ``is_sorted`` only needs to hold within a run."""
    bases = np.zeros(len(starts), np.uint64)
    if is_sorted:
        bases, deltas = columns[0][starts], np.empty_like(columns[0])
        np.subtract(columns[0][1:], columns[0][:-1], out=deltas[1:])
        deltas[starts] = 0
        columns = [deltas, *columns[1:]]
    widths = [max(1, (int(column.max()).bit_length() + 7) // 8) for column in columns]
    # Bytes of equal significance are similar, so storing them together improves compression.
    planes = np.empty((sum(widths), len(columns[0])), np.uint8)
    for plane, source in zip(
        planes, _byte_planes(map(np.ascontiguousarray, columns), widths)
    ):
        plane[:] = source
    header = bytes([is_sorted, len(widths), *widths])
    compress = zstandard.ZstdCompressor(1).compress
    return [
        base.to_bytes(_ORIGIN_BYTES) + header + compress(planes[:, start:end].copy())
        for base, (start, end) in zip(
            bases.tolist(), pairwise([*starts.tolist(), None])
        )
    ]


def deserialize_columns(parcel: bytes) -> list[np.ndarray]:
    """Deserialize a payload. A sorted column is uint64; others use the narrowest type that fits."""
    return deserialize_runs([parcel])[0]


def deserialize_all(payloads: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Deserialize and concatenate payloads that have the same columns and encoding."""
    return (
        deserialize_runs(payload.as_py() for payload in payloads)[0]
        if len(payloads)
        else []
    )


def deserialize_runs(payloads: Iterable[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the concatenated columns of one or more payloads and each payload's row offset."""
    bases, is_sorted, widths, parts = zip(*map(_parse_payload, payloads))
    lengths = [part.shape[1] for part in parts]
    starts = np.cumsum(lengths) - lengths
    max_widths = [max(column) for column in zip(*set(widths))]
    planes = parts[0]
    if len(parts) > 1:
        plane_offsets = np.cumsum(max_widths) - max_widths
        plane_indices = {
            layout: concat_ranges(plane_offsets, np.array(list(layout)))
            for layout in set(widths)
        }
        planes = np.zeros((sum(max_widths), sum(lengths)), np.uint8)
        for layout, part, start in zip(widths, parts, starts.tolist()):
            planes[plane_indices[layout], start : start + part.shape[1]] = part

    item_sizes = [1 << (width - 1).bit_length() for width in max_widths]
    if is_sorted[0]:
        item_sizes[0] = 8
    columns = [np.zeros(planes.shape[1], f"<u{size}") for size in item_sizes]
    for plane, target in zip(planes, _byte_planes(columns, max_widths)):
        target[:] = plane
    if is_sorted[0]:
        # The delta from one payload's last value to the next payload's first may wrap around.
        deltas = columns[0]
        boundary_deltas = np.array(bases, np.uint64)
        boundary_deltas[1:] -= (boundary_deltas + np.add.reduceat(deltas, starts))[:-1]
        deltas[starts] = boundary_deltas
        np.cumsum(deltas, out=deltas)
    return columns, starts


def serialize_by_shard(columns: Columns, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize rows into one payload per shard. Rows must be sorted by their first column."""
    if np.any(shard_ids[1:] < shard_ids[:-1]):
        shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max()))
        sort_indices = np.argsort(shard_ids, kind="stable")
        shard_ids, *columns = (
            column.take(sort_indices) for column in (shard_ids, *columns)
        )
    starts = find_run_starts(shard_ids)
    payloads = pa.array(serialize_runs(columns, starts, is_sorted=True), pa.binary())
    return pa.record_batch(
        {"shard": shard_ids[starts].astype(np.int64), "parcel": payloads}
    )


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-empty array of 64-bit values in ascending order, with their original indices.

    A direct sort is several times faster than an argsort, so each value's index is packed into its
    low bits. If both do not fit, the value's lowest bits are dropped and a merge sort fixes the
    order afterwards, which is cheap because the data is nearly sorted by then.
    """
    min_value = values.min()
    index_bits = len(values).bit_length()
    excess_bits = max(0, int(values.max() - min_value).bit_length() + index_bits - 64)
    packed = values - min_value
    packed >>= excess_bits
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    sort_indices = packed.view(np.int64)
    sorted_values = values.take(sort_indices)
    if np.any(sorted_values[1:] < sorted_values[:-1]):
        fixup_indices = np.argsort(sorted_values, kind="stable")
        return sorted_values.take(fixup_indices), sort_indices.take(fixup_indices)
    return sorted_values, sort_indices


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    sorted_values, sort_indices = sort_with_indices(values)
    ranks = np.empty(len(values), np.min_scalar_type(len(values)))
    is_new_value = sorted_values[1:] != sorted_values[:-1]
    ranks[sort_indices] = np.cumulative_sum(
        is_new_value, dtype=ranks.dtype, include_initial=True
    )
    return ranks


def sum_by_rank(ranks: np.ndarray, keys: Columns, values: Columns) -> list[np.ndarray]:
    """Group rows by rank and return ``ranks``, ``keys`` and summed ``values``, sorted by rank."""
    ranks, sort_indices = sort_with_indices(ranks)
    starts = find_run_starts(ranks)
    duplicates = np.flatnonzero(ranks[1:] == ranks[:-1])
    first_indices = sort_indices.take(starts)
    duplicate_indices = sort_indices[1:].take(duplicates)
    group_ids = duplicates - np.arange(len(duplicates))
    totals = [
        column.take(first_indices).astype(np.min_scalar_type(column.sum()))
        for column in values
    ]
    for total, column in zip(totals, values):
        np.add.at(total, group_ids, column.take(duplicate_indices).astype(total.dtype))
    return [
        ranks.take(starts),
        *(column.take(first_indices) for column in keys),
        *totals,
    ]


def _parse_payload(parcel: bytes) -> tuple[int, int, bytes, np.ndarray]:
    """Parse a payload into its base value, sorted flag, column byte widths and byte planes."""
    is_sorted, num_columns = parcel[_ORIGIN_BYTES : _ORIGIN_BYTES + 2]
    header_end = _ORIGIN_BYTES + 2 + num_columns
    base = int.from_bytes(parcel[:_ORIGIN_BYTES])
    widths = parcel[header_end - num_columns : header_end]
    data = np.frombuffer(
        zstandard.decompress(memoryview(parcel)[header_end:]), np.uint8
    )
    return base, is_sorted, widths, data.reshape(sum(widths), -1)


def _byte_planes(
    columns: Iterable[np.ndarray], widths: Iterable[int]
) -> Iterable[np.ndarray]:
    for column, width in zip(columns, widths):
        yield from column.view(np.uint8).reshape(len(column), -1).T[:width]
