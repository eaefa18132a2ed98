"""Tests for vector similarity edges and clusters against a brute-force all-pairs reference."""

from itertools import combinations

import numpy as np

from rollbook.llm import definitions, grid_join
from rollbook.llm.grid_join import group_similar_vectors
from rollbook.llm.queries import embedding_duplicates
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.samples import create_df

SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 4,
    [1.0, None, 0, 0],
    [1.0, np.nan, 0, 0],
    [-np.inf, 1.0, 0, 0],
]


def make_random_vectors(count, dim, seed=0):
    return (
        np.random.default_rng(seed)
        .normal(size=(count, dim))
        .astype(np.float32)
        .tolist()
    )


def brute_force_clusters(rows, threshold):
    def get_key_and_unit_vector(vec_id, vector, label):
        vector = np.array(vector or [], float)
        if None not in (vec_id, label) and np.isfinite(vector).all() and vector.any():
            return (label, len(vector)), vector / np.linalg.norm(vector)

    valid_rows = [
        (i, *normalized)
        for i, row in enumerate(rows)
        if (normalized := get_key_and_unit_vector(*row))
    ]
    edges = [
        (left, right)
        for (left, left_key, a), (right, right_key, b) in combinations(valid_rows, 2)
        if left_key == right_key and a @ b >= threshold
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    component_ids = reference_connected_components(
        (rows[left][0], rows[right][0]) for left, right in edges
    )
    assignments = [
        (row[0], n, component_ids.get(row[0], row[0])) for row, n in zip(rows, degrees)
    ]
    return [(*assignment, assignment[0] == assignment[2]) for assignment in assignments]


def test_deep_recursion_with_small_leaves_finds_all_edges(cluster, monkeypatch):
    vectors = [
        *((vector, 0) for vector in make_random_vectors(400, 4)),
        *(
            (vector, 1)
            for vector in make_random_vectors(60, 4, 1)
            + make_random_vectors(20, 2)
            + make_random_vectors(9, 7) * 2
        ),
        *[([1.0, 2, 3, 4], 0), ([1e30, 2e30, 3e30, 4e30], 0), ([1.0, 2, 3, 4], None)]
        * 70,
        *((vector, 0) for vector in INVALID_EMBEDDINGS * 2),
    ]
    rows = [(i * 7919 % 1009 - 9, *vector) for i, vector in enumerate(vectors)]
    rows += [rows[5], (None, *vectors[5])]
    leaf_pair_counts = []
    original_join_leaves = grid_join._join_leaves

    def spy_join_leaves(sorted_df, pairs_df, *args):
        leaf_pair_counts.append(pairs_df.filter("label = 0").count())
        return original_join_leaves(sorted_df, pairs_df, *args)

    monkeypatch.setattr(grid_join, "_join_leaves", spy_join_leaves)
    embeddings_df = with_conflicting_columns(
        create_df(cluster, SCHEMA, rows), "length", "leaf", "kept"
    )
    assert_rows_equal(
        group_similar_vectors(embeddings_df, 0.97, axes=5, leaf_size=16),
        brute_force_clusters(rows, 0.97),
    )
    assert leaf_pair_counts[0] < 0.6 * (26 * 27 / 2)


def test_interval_bisection_prunes_distant_pairs_and_compares_close_pairs_once():
    points = np.linspace(0, 8, 2000)[:, None]
    comparison_counts = np.zeros((2000, 2000), int)
    for a, b in grid_join._iter_candidate_intervals(
        points, slice(0, 2000), slice(0, 2000), reach=0.25
    ):
        comparison_counts[a, b] += 1
    assert (comparison_counts[np.triu(np.abs(points - points.T) <= 0.5)] == 1).all()
    assert comparison_counts.mean() < 0.25


def test_synthetic_near_duplicate_clusters_match_reference_sql(spark, tmp_path):
    base = np.array(make_random_vectors(400, 64))
    perturbed = base[:300] + np.linspace(0, 0.6, 300)[:, None] * make_random_vectors(
        300, 64, 1
    )
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate([*base.tolist(), *perturbed.tolist()])
    ]
    create_df(spark, SCHEMA, [*rows, (-1, None, 0)]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual_df = embedding_duplicates(spark, str(tmp_path))
    assert_matches_sql(actual_df, tmp_path, definitions.EMBEDDING_DUPLICATES_SQL)
    assert 100 < actual_df.filter("NOT kept").count() < 300


def test_empty_input_returns_no_clusters(spark):
    assert group_similar_vectors(create_df(spark, SCHEMA, []), 0.9).isEmpty()
