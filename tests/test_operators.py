"""Test the generic operators against brute-force reference implementations in plain Python."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedmill.functions.text import trigrams
from deedmill.operators import neighbours, paths
from deedmill.operators.components import with_component
from deedmill.operators.frames import build_report
from deedmill.operators.neighbours import find_nearest_prior_events
from deedmill.operators.overlap import with_overlap
from deedmill.operators.pagerank import TOLERANCE, pagerank
from deedmill.operators.paths import (
    find_terminal_nodes,
    count_group_hops,
    find_nearest_terminals,
)
from deedmill.operators.quantiles import exact_median
from deedmill.operators.sequences import with_running_aggregates
from deedmill.operators.similarity import find_similar_pairs
from deedmill.operators.skew import (
    join_with_skew_handling,
    detect_hot_keys,
    lookup,
    detect_join_hot_keys,
    join_many_to_many,
)
from deedmill.operators.versions import current_rows
from deedmill.sources.scratch import scratch_path
from tests.comparing import measure_shuffle_bytes, get_largest_partition_share


def counted(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_current_rows_keeps_ties_and_drops_null_keys_and_versions(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, "x"),
        ("a", 2, "x"),
        ("a", 2, "y"),
        (None, 3, ""),
        ("b", None, ""),
    ]
    current_df = current_rows(
        build_report(spark, rows, "id string, v int, text string"), ["id"], "v"
    )
    assert counted(current_df) == {("a", 2, "x"): 2, ("a", 2, "y"): 1}


def test_detect_hot_keys_finds_key_with_one_third_of_rows(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert counted(df.filter(detect_hot_keys(df, ["key"]))) == {(-1,): 100_000}
    assert detect_hot_keys(df.filter("key >= 0"), ["key"]) is None


@pytest.mark.parametrize("operator", ["lookup", "current_rows"])
def test_aqe_skew_join_applies_when_joining_to_aggregate(spark, operator):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, -1, id % 99) AS key", "id % 1 AS v", "id"
    )
    if operator == "lookup":
        joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    else:
        joined_df = current_rows(df, ["key"], "v")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_matches_left_join_for_arbitrary_hot_keys(spark):
    parents_df = build_report(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")],
        "key int, p string",
    )
    children_df = build_report(
        spark,
        [(1, "x")] * 40 + [(2, "y"), (2, None), (5, "z"), (None, "n")],
        "key int, c string",
    )
    is_hot_key = F.coalesce(F.col("key").isin(1, 3, 5), F.lit(True))
    expected = counted(parents_df.join(children_df, "key", "left"))
    assert (
        counted(join_with_skew_handling(parents_df, [children_df], ["key"], is_hot_key))
        == expected
    )


def test_detect_join_hot_keys_counts_only_latest_versions(spark):
    df = spark.range(600).selectExpr("id % 2 AS key", "if(id % 2 = 0, id, 0) AS v")
    is_hot_key = detect_join_hot_keys([df, df], ["key"], version="v")
    assert counted(df.filter(is_hot_key)) == {(1, 0): 300}


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(400, 400), (60_000, 1), (2, 30_000)]
)
def test_join_many_to_many_distributes_hot_key_across_partitions(
    unbroadcast, left_rows, right_rows
):
    left_df = unbroadcast.range(left_rows).selectExpr("0 AS key", "id AS a")
    right_df = unbroadcast.range(right_rows).selectExpr("0 AS key", "id AS b")
    joined_df = join_many_to_many(left_df, right_df, ["key"])
    assert joined_df.count() == joined_df.distinct().count() == left_rows * right_rows
    assert get_largest_partition_share(joined_df) < 0.3


def test_running_aggregates_carry_over_between_slices_of_hot_groups(
    spark, tiny_hot_keys
):
    rng = random.Random(2)
    keys = ["hot"] * 100 + [None] * 40 + [f"cold {n}" for n in range(60)]
    rows = [
        (rng.choice(keys), seq, rng.choice([None] * 30 + [seq])) for seq in range(400)
    ]
    seen, expected = defaultdict(list), Counter()
    for key, seq, value in rows:
        expected[
            key, seq, value, sum(seen[key]), seen[key][-1] if seen[key] else None
        ] += 1
        seen[key] += [] if value is None else [value]

    unordered_df = build_report(
        spark, rng.sample(rows, len(rows)), "key string, at int, value int"
    )
    value = F.col("value")
    result_df = with_running_aggregates(
        unordered_df, ["key"], ["at"], sums={"total": value}, lasts={"last": value}
    )
    assert counted(result_df) == expected


def test_exact_median_of_hot_and_ordinary_groups(spark, tiny_hot_keys):
    rng = random.Random(3)
    groups = {
        size: [float(rng.randrange(40)) for _ in range(size)]
        for size in (1, 2, 3, 4, 50, 301)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ]
    medians_df = exact_median(
        build_report(spark, rows, "size int, value double"), ["size"], "value"
    )
    assert set(counted(medians_df)) == {
        (n, n, statistics.median(values)) for n, values in groups.items()
    }


@pytest.mark.parametrize("array_limit", [2, 1000])
def test_overlap_matches_for_array_and_join_strategies(spark, array_limit):
    sets = {"a": {1, 2, 3}, "b": {3}, "c": {4, 5}, "d": set(), None: set()}
    members = [(name, member) for name, items in sets.items() for member in items] * 2
    pairs = [(first, second) for first in sets for second in sets]
    result_df = with_overlap(
        build_report(spark, pairs, "x string, y string"),
        F.col("x"),
        F.col("y"),
        build_report(spark, members, "name string, member int"),
        array_limit,
    )
    assert counted(result_df) == Counter(
        (x, y, bool(sets[x] & sets[y]) if sets[x] and sets[y] else None)
        for x, y in pairs
    )


def test_connected_components_of_chain_star_cycle_and_isolated_nodes(spark):
    chain = range(300)
    star = range(300, 500)
    cycle = range(500, 505)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 400) for leaf in star),
        *zip(cycle, [*cycle[1:], 500]),
        *[(1, 0), (505, 505), (506, None)],
    ]
    labelled_df = with_component(
        spark.range(508), "id", build_report(spark, edges, "a long, b long")
    )
    nodes_by_component = defaultdict(set)
    for node, component in labelled_df.collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(star),
        set(cycle),
        {505},
        {506},
        {507},
    ]


def test_find_terminal_nodes_resolves_long_paths_and_returns_null_for_cycles(spark):
    edges = [(n, n - 1, 2) for n in range(1, 200)] + [
        (300, 301, 1),
        (301, 302, 1),
        (302, 301, 1),
    ]
    terminals_df = find_terminal_nodes(
        build_report(spark, edges, "node int, target int, steps int")
    )
    unresolved_rows = {(n, None, None) for n in (300, 301, 302)}
    assert (
        set(counted(terminals_df))
        == {(n, 0, 2 * n) for n in range(1, 200)} | unresolved_rows
    )


def test_find_nearest_terminals_matches_breadth_first_search(spark):
    rng = random.Random(4)
    adjacency = {
        n: rng.choices(range(130), k=rng.choice([1, 1, 2, 3])) for n in range(120)
    }
    adjacency |= {200: [201, 202], 201: [200], 202: [202]}

    def bfs(node):
        frontier = {node}
        for distance in range(len(adjacency)):
            if terminals := frontier - adjacency.keys():
                return node, min(terminals), distance
            frontier = {target for n in frontier for target in adjacency[n]}
        return node, None, None

    edges = [
        (node, target, 1) for node, targets in adjacency.items() for target in targets
    ]
    result_df = find_nearest_terminals(
        build_report(spark, edges, "node int, target int, steps int")
    )
    assert counted(result_df) == Counter(map(bfs, adjacency))


def test_count_group_hops_runs_one_iteration_per_hop_and_writes_each_node_once(
    spark, monkeypatch
):
    written_paths = []

    def spy_scratch_path(session) -> str:
        written_paths.append(scratch_path(session))
        return written_paths[-1]

    monkeypatch.setattr(paths, "scratch_path", spy_scratch_path)
    members = [(n + step, n) for n in range(12) for step in (0, 1)] + [
        (50, 3),
        (60, 99),
    ]
    hops_df = count_group_hops(
        build_report(spark, members, "node long, group long"), spark.range(1)
    )
    assert counted(hops_df) == Counter([*((n, n) for n in range(13)), (50, 4)])
    assert len(written_paths) == 14 and spark.read.parquet(*written_paths).count() == 14


def test_pagerank_matches_linear_system_solution(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(25), n % 30, rng.randint(1, 9)) for n in range(60)]
    edges += [(0, 30, 1), (30, 31, 1), (31, 30, 4)]
    weights = np.zeros((32, 32))
    for node, target, weight in edges:
        weights[target, node] += weight
    outgoing = weights.sum(axis=0)
    transition_matrix = np.where(
        outgoing > 0, weights / np.maximum(outgoing, 1), 1 / 32
    )
    expected_scores = np.linalg.solve(
        np.eye(32) - 0.85 * transition_matrix, np.full(32, 0.15 / 32)
    )

    ranks = sorted(
        pagerank(
            build_report(spark, edges, "node int, target int, weight long")
        ).collect()
    )
    assert [(row.incoming, row.outgoing) for row in ranks] == list(
        zip(weights.sum(axis=1), outgoing)
    )
    assert np.abs(expected_scores - [row.score for row in ranks]).sum() < TOLERANCE


@pytest.mark.parametrize(
    ("threshold", "bucket_size"), [(0.8, 500), (0.8, 3), (0.6, 20)]
)
def test_find_similar_pairs_matches_brute_force_for_any_bucket_size(
    spark, threshold, bucket_size
):
    rng = random.Random(6)
    base_names = [
        "".join(rng.choices("ABCDE ", k=length))
        for length in (3, 4, 6, 7, 12, 20, 20, 45)
    ]
    names = {None, "", "AB", "AAA", "AAAA", "AAAAA", "AAAAAA"}
    for base_name in base_names * 25:
        pos = rng.randrange(len(base_name) + 1)
        names.add(
            base_name[:pos]
            + rng.choice(["", "A", "É", "\U0001f3e0"])
            + base_name[pos + rng.randrange(2) :]
        )
    trigram_sets = {
        name: {name[n : n + 3] for n in range(len(name) - 2)}
        for name in names
        if name and name[2:]
    }
    scored_pairs = (
        (
            a,
            b,
            len(trigram_sets[a] & trigram_sets[b])
            / len(trigram_sets[a] | trigram_sets[b]),
        )
        for a, b in combinations(sorted(trigram_sets), 2)
    )
    expected = Counter(pair for pair in scored_pairs if pair[2] >= threshold)

    names_df = build_report(spark, [(name,) for name in names] * 2, "name string")
    assert len(expected) > 50
    assert (
        counted(find_similar_pairs(names_df, trigrams, threshold, bucket_size))
        == expected
    )


def test_long_dissimilar_values_are_not_shuffled_pairwise(spark):
    rng = random.Random(7)
    # Random 700-character names, plus a near-duplicate of the first.
    names = ["".join(rng.choices("ABCDEFGHIJKL", k=700)) for _ in range(300)]
    names.append(names[0] + "Z")
    names_df = build_report(spark, zip(names), "name string")
    pairs = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: pairs.extend(find_similar_pairs(names_df, trigrams, 0.8).collect()),
    )
    assert [row[:2] for row in pairs] == [(names[0], names[-1])]
    assert 0 < shuffle_bytes < 60e6


def test_similar_pairs_are_found_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    # Sets of 59 to 68 tokens, each a subset of the next, spanning the first size-class boundary.
    base_name = "".join(map(chr, range(0x100, 0x146)))
    names = [base_name[:length] for length in range(61, 71)]
    pairs_df = find_similar_pairs(
        build_report(session, zip(names), "name string"), trigrams, 0.8
    )
    assert counted(pairs_df.drop("similarity")) == Counter(combinations(names, 2))


def test_neighbour_search_uses_smaller_radii_only_for_dense_cells(spark, monkeypatch):
    search_calls = []
    original_search = neighbours._nearest_within

    def spy_search(queries_df, candidates_df, count, radius, days):
        search_calls.append((radius, queries_df.count()))
        return original_search(queries_df, candidates_df, count, radius, days)

    monkeypatch.setattr(neighbours, "_nearest_within", spy_search)
    rng = random.Random(8)
    dense = [
        (n, n, rng.randrange(200), rng.randrange(200), n % 2, 0) for n in range(900)
    ]
    sparse = [(n, n, 1_000 * n, 0, 0, 0) for n in range(900, 40_000)]
    events_df = build_report(
        spark, dense + sparse, "id int, site int, x long, y long, day int, value int"
    )
    nearest_by_id = {
        row.id: row.neighbour_id
        for row in find_nearest_prior_events(events_df, 1, 100, 5).collect()
    }
    assert nearest_by_id == {
        n: min(dense[::2], key=lambda other: (math.dist((x, y), other[2:4]), other[0]))[
            0
        ]
        for n, _, x, y, *_ in dense[1::2]
    }
    assert len(search_calls) == 3 and all(
        query_count <= 900 for radius, query_count in search_calls if radius < 100
    )


@pytest.mark.parametrize("events_per_cell", [1, 1000])
def test_find_nearest_prior_events_matches_brute_force(spark, events_per_cell):
    rng = random.Random(7)
    site_coords = [(0, 0)] * 8 + [
        (rng.randint(-12, 12) * 5, rng.randint(-12, 12) * 5) for _ in range(40)
    ]
    sites = rng.choices(
        range(len(site_coords)), [20] + [1] * (len(site_coords) - 1), k=400
    )
    events = [
        (n, site, *site_coords[site], rng.randint(-3, 12), -n)
        for n, site in enumerate(sites)
    ]
    expected = Counter()
    for event_id, site, x, y, day, _ in events:
        candidates = sorted(
            (math.sqrt((x - x2) ** 2 + (y - y2) ** 2), other_id)
            for other_id, site2, x2, y2, day2, _ in events
            if site2 != site and 1 <= day - day2 <= 5
        )
        nearest = [
            (distance, other_id)
            for distance, other_id in candidates[:3]
            if distance <= 25
        ]
        expected.update(
            (event_id, rank, other_id, -other_id, d)
            for rank, (d, other_id) in enumerate(nearest, 1)
        )

    events_df = build_report(
        spark, events, "id int, site int, x long, y long, day int, value int"
    )
    assert (
        counted(find_nearest_prior_events(events_df, 3, 25, 5, events_per_cell))
        == expected
    )
