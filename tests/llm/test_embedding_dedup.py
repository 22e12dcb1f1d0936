import math

import numpy as np
import pytest

from deedmill.llm.embedding_dedup import group_similar_vectors
from deedmill.operators.frames import build_report
from tests.llm.corpus import find_connected_components, unordered, with_clashing_columns

COLUMNS = "vec_id long, embedding array<double>"


def compute_expected_groups(matrix: np.ndarray, threshold: float) -> list[tuple]:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= threshold
    component_ids = find_connected_components(
        list(range(len(normalized))), np.argwhere(adjacency).tolist()
    )
    degrees = adjacency.sum(axis=1) - 1
    return unordered(
        [
            (n, int(degrees[n]), component_ids[n], component_ids[n] == n)
            for n in component_ids
        ]
    )


@pytest.mark.parametrize(
    ("dimensions", "block_rows"), [(3, 10_000), (64, 90), (1_100, 200)]
)
def test_groups_match_brute_force_comparison(spark, dimensions, block_rows):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(40, dimensions))
    # A third of the vectors share one centroid, with enough noise that similarities straddle 0.9.
    cluster_ids = np.concatenate([np.zeros(150, int), rng.integers(40, size=300)])
    matrix = centroids[cluster_ids] + rng.normal(size=(450, dimensions)) / 3
    matrix = np.concatenate([matrix, matrix[:20], 7 * matrix[200:210]])
    vectors_df = build_report(spark, enumerate(matrix.tolist()), COLUMNS)
    groups_df = group_similar_vectors(vectors_df, block_rows=block_rows)
    assert unordered(groups_df) == compute_expected_groups(matrix, 0.9)


def test_classifies_pairs_near_threshold_correctly(spark):
    threshold_angle = math.acos(0.9)
    angles = [1, 1 + threshold_angle - 1e-10, 1 - threshold_angle - 1e-10]
    rows = enumerate([math.cos(angle), math.sin(angle)] for angle in angles)
    groups_df = group_similar_vectors(build_report(spark, rows, COLUMNS))
    assert unordered(groups_df) == [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        *[(1, [1.0, 1.0])] * 2,
        *[
            (2, [1e300, 1e300]),
            (None, [1e-300, 1e-300]),
            (3, [1.0, 1.0, 0.0]),
            (4, [-1.0, -1.0]),
        ],
    ]
    groups_df = group_similar_vectors(
        with_clashing_columns(build_report(spark, rows, COLUMNS))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, 4, *range(100, 112))]
    duplicates = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    assert unordered(groups_df) == unordered(singletons + duplicates)


def test_handles_empty_input(spark):
    assert group_similar_vectors(build_report(spark, [], COLUMNS)).collect() == []
