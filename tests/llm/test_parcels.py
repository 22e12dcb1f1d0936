"""Check that n-gram counts and lookups are exact, with low per-row and per-payload overhead."""

import cProfile
import pstats
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deedmill.llm import parcels
from deedmill.llm.ngram_model import _lookup_in_shard
from deedmill.llm.parcels import (
    serialize_by_shard,
    sum_by_rank,
    deserialize_columns,
    deserialize_all,
    serialize_columns,
)

MAX_UINT64 = 2**64 - 1


def numbers(count: int, bits: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << bits, count, np.uint64)


VALUES = {
    "one": np.array([MAX_UINT64], np.uint64),
    "equal": np.full(256, 7, np.uint64),
    "narrow": numbers(5_000, 9),
    "wide": np.tile(numbers(70_000, 64), 2),
    "apart in the last bits only": np.append(numbers(5_000, 10), np.uint64(MAX_UINT64)),
}


def spy_on_argument_sizes(monkeypatch, function_name: str, arg_index: int) -> list[int]:
    """Patch a NumPy function to record the length of one positional argument on each call."""
    sizes, original = [], getattr(np, function_name)

    def record_call(*args, **kwargs):
        sizes.append(len(args[arg_index]))
        return original(*args, **kwargs)

    monkeypatch.setattr(np, function_name, record_call)
    return sizes


def assert_lookup_results(keys: np.ndarray, queries: list[np.ndarray]) -> None:
    value_columns = [numbers(len(keys), bits, seed=bits) for bits in (40, 20, 9, 3, 1)]
    shard_payloads = (
        [serialize_columns([keys, *value_columns], is_sorted=True)] if len(keys) else []
    )
    requests = [
        {"shard": 0, "parcel": serialize_columns([query], is_sorted=True), "level": 0}
        for query in queries
    ]
    responses = _lookup_in_shard(
        pa.Table.from_pylist(requests), pa.table({"parcel": shard_payloads}), order=2
    )
    values_by_key = dict(zip(keys.tolist(), zip(*value_columns)))
    for query, response in zip(queries, responses["parcel"].to_pylist(), strict=True):
        assert list(zip(*deserialize_columns(response))) == [
            values_by_key.get(key, (0,) * 5) for key in query.tolist()
        ]


@pytest.mark.parametrize("is_sorted", [False, True])
def test_payloads_with_mixed_bit_widths_round_trip(is_sorted):
    shapes = [(300, 64, 1), (1, 3, 64), (40, 20, 9), (1, 64, 33), (700, 1, 17)]
    batches = [
        [np.sort(numbers(n, key_bits)), numbers(n, value_bits)]
        for n, key_bits, value_bits in shapes
    ]
    actual = deserialize_all(
        pa.array([serialize_columns(batch, is_sorted) for batch in batches])
    )
    assert [column.tolist() for column in actual] == np.hstack(batches).tolist()


def test_small_payloads_have_low_call_overhead():
    keys = np.sort(numbers(50_000, 51))
    num_shards = 2_048
    columns = [keys, *(numbers(len(keys), bits) for bits in (20, 20, 9, 9, 9))]
    with cProfile.Profile() as profile:
        sharded = serialize_by_shard(columns, keys >> 40)
        actual = deserialize_all(sharded["parcel"])
    assert sharded["shard"].to_pylist() == list(range(num_shards))
    assert np.array_equal(actual, columns)
    assert pstats.Stats(profile).total_calls < 20 * num_shards


@pytest.mark.parametrize("kind", VALUES)
def test_sort_order_and_dense_ranks_match_numpy(kind):
    values = VALUES[kind]
    sorted_values, sort_indices = parcels.sort_with_indices(values)
    assert np.array_equal(sorted_values, np.sort(values))
    assert np.array_equal(sort_indices, np.argsort(values, kind="stable"))
    assert np.array_equal(
        parcels.dense_ranks(values), np.unique(values, return_inverse=True)[1]
    )


@pytest.mark.parametrize("kind", VALUES)
def test_sums_exceeding_input_dtype_do_not_overflow(kind):
    values = VALUES[kind]
    ranks, keys, totals = sum_by_rank(
        values, [~values], [np.full(len(values), 255, np.uint8)]
    )
    expected = sorted(
        (rank, 255 * count) for rank, count in Counter(values.tolist()).items()
    )
    assert list(zip(ranks.tolist(), totals.tolist())) == expected
    assert np.array_equal(keys, ~ranks)


def test_aggregates_hashes_without_argsort(monkeypatch):
    argsort_sizes = spy_on_argument_sizes(monkeypatch, "argsort", 0)
    keys = np.tile(numbers(20_000, 56), 3)
    *_, totals = sum_by_rank(keys, [], [np.ones(len(keys), np.uint8)])
    assert totals.tolist() == [3] * 20_000
    assert not argsort_sizes


def test_most_lookups_avoid_binary_search(monkeypatch):
    searchsorted_sizes = spy_on_argument_sizes(monkeypatch, "searchsorted", 1)
    keys = np.unique(numbers(60_000, 40))
    queries = [
        np.union1d(keys[n::10], numbers(6_000, 40, seed=n + 1)) for n in range(10)
    ]
    assert_lookup_results(keys, queries)
    assert sum(searchsorted_sizes) < sum(map(len, queries)) / 10


@pytest.mark.parametrize("size", [0, 1, 255, 256, 3_000])
def test_lookup_finds_densely_clustered_keys(size):
    keys = 2 * np.arange(1, size + 1, dtype=np.uint64)
    max_key_query = np.array([(1 << 40) - 1], np.uint64)
    assert_lookup_results(
        keys, [np.arange(2 * size + 3, dtype=np.uint64), max_key_query]
    )


def test_highest_order_ngram_lookup_returns_only_counts():
    entry = np.array([[9], [4], [6], [1], [1], [1]], np.uint64)
    requests = [
        {"shard": 0, "parcel": serialize_columns(entry[:1], True), "level": level}
        for level in range(3)
    ]
    responses = _lookup_in_shard(
        pa.Table.from_pylist(requests),
        pa.table({"parcel": [serialize_columns(entry, True)]}),
        3,
    )
    actual = [
        np.ravel(deserialize_columns(response)).tolist()
        for response in responses["parcel"].to_pylist()
    ]
    assert actual == [[4, 6, 1, 1, 1], [4, 6, 1, 1, 1], [4]]
