import random
import re
from itertools import combinations

import pytest
import xxhash

from deedmill.llm.simhash import (
    find_hamming_pairs,
    drop_near_copies,
    group_near_duplicates,
)
from deedmill.operators.frames import build_report
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    find_connected_components,
    prose,
    unordered,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def compute_expected_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    offsets = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in offsets
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def make_near_duplicates() -> list[tuple]:
    rng = random.Random(2)
    texts = []
    for _ in range(25):
        words = prose(rng, 600).split()
        for _ in range(rng.randrange(1, 8)):
            words[rng.randrange(600)] = rng.choice(["CHANGED", "Édité"])
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force_comparison(spark):
    rows = make_near_duplicates()
    hashes = {key: compute_expected_simhash(text) for key, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if distance(hashes[a], hashes[b]) <= 2
    ]
    components = find_connected_components(list(hashes), edges)
    assert 25 <= len(set(components.values())) < len(rows)

    groups_df = group_near_duplicates(documents(spark, rows)).drop("group_size")
    assert unordered(groups_df) == unordered(
        [(key, hashes[key], components[key]) for key in hashes]
    )
    deduped_df = drop_near_copies(documents(spark, rows))
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        set(components.values())
    )


@pytest.mark.parametrize(
    ("max_distance", "crowded_bucket"),
    [(0, 9), (1, 1), (2, 2_000), (2, 12), (3, 12), (5, 40)],
)
def test_finds_all_hamming_pairs_regardless_of_bucket_splits(
    spark, max_distance, crowded_bucket
):
    rng = random.Random(3)
    base_hash = rng.getrandbits(64)
    hashes = {
        0,
        2**63,
        2**64 - 1,
        *(base_hash ^ rng.getrandbits(12) for _ in range(100)),
    }
    for _ in range(150):
        hashes.add(
            base_hash ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        )
    hashes = sorted(map(signed, hashes))
    df = build_report(spark, [(value,) for value in hashes], "fingerprint long")
    actual = {
        tuple(row)
        for row in find_hamming_pairs(df, max_distance, crowded_bucket).collect()
    }
    assert actual == {
        pair for pair in combinations(hashes, 2) if distance(*pair) <= max_distance
    }


def test_handles_edge_case_documents(odd_docs, no_broadcasts):
    groups = group_near_duplicates(odd_docs).collect()
    expected = [
        (key, compute_expected_simhash(text)) for key, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert unordered([row[:2] for row in groups]) == unordered(expected)
    assert {row[2:] for row in groups if row.fingerprint == 0} == {(1, 4)}

    deduped_df = drop_near_copies(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [
        0,
        1,
        4,
        5,
        6,
        6,
        7,
        8,
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert (
        group_near_duplicates(no_docs).collect()
        == drop_near_copies(no_docs).collect()
        == []
    )
