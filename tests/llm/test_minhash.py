"""Tests for MinHash near-duplicate clusters against a brute-force all-pairs reference."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import components, definitions
from rollbook.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from rollbook.llm.queries import text_duplicates
from rollbook.llm.shingles import CirculantMinHash, iter_shingle_sets
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    reference_connected_components,
    create_text_df,
    with_conflicting_columns,
)
from tests.samples import create_df


def reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_clusters(rows, width, threshold):
    shingle_sets = [(doc_id, reference_shingles(text, width)) for doc_id, text in rows]
    valid_sets = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    component_ids = reference_connected_components(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(valid_sets, 2)
        if len(a & b) >= threshold * len(a | b)
    )
    assignments = [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets
    ]
    return [(*assignment, assignment[0] == assignment[2]) for assignment in assignments]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_edge_case_corpus():
    """Build dense and sparse clusters, a chain, pairs above and below threshold, and edge cases."""
    rng = Random(0)
    dense_base = prose(rng, 200)
    sparse_base = prose(rng, 100)
    long_text = prose(rng, 20_000)
    variants = [apply_random_edits(rng, sparse_base, 3) for _ in range(40)]
    texts = [
        *(apply_random_edits(rng, dense_base, rng.randrange(3)) for _ in range(120)),
        *variants,
        *(apply_random_edits(rng, variant, 1) for variant in variants[::2]),
        *(
            make_numbered_words("chain", start, start + 100)
            for start in range(0, 200, 5)
        ),
        *(
            make_numbered_words(prefix, 0, n_words)
            for prefix, n_words in zip("aabb", (102, 87, 102, 86))
        ),
        *(
            long_text,
            apply_random_edits(rng, long_text, 50),
            long_text[: len(long_text) // 2],
        ),
        *(*EDGE_CASE_TEXTS * 2, "Two words", "two\tWORDS\n", "École", "école"),
    ]
    rows = [*zip(rng.sample(range(-100, 2**40), len(texts)), texts)]
    # The smallest ID shares LSH buckets with the dense cluster but is not a member of it.
    return [
        *rows,
        (-999, apply_random_edits(rng, dense_base, 7)),
        (None, dense_base),
        rows[0],
        (rows[130][0], "x"),
    ]


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_set_sizes_and_overlaps_match_reference(width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b a b a b a",
        " A b\x0ba\x0cB ",
        "b a",
        "a\x1cb",
        "a a",
        "a",
    ]
    hashed_sets = [
        set(hashes)
        for hashes in iter_shingle_sets(pa.array(["skipped", *texts])[1:], width)
    ]
    reference_sets = [reference_shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


def test_batch_without_words_yields_empty_shingle_sets():
    assert list(
        map(len, iter_shingle_sets(pa.array([None, "", " "], pa.string()), 3))
    ) == [0, 0, 0]


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = CirculantMinHash(bands=128, rows_per_band=8, seed=0)
    left, right = iter_shingle_sets(
        pa.array(
            [make_numbered_words("w", 0, 800), make_numbered_words("w", 200, 1000)]
        ),
        1,
    )
    agreement = np.mean(minhash.signature(left) == minhash.signature(right))
    assert agreement == pytest.approx(0.6, abs=0.05)


def test_clusters_are_exact_when_large_buckets_span_many_blocks(cluster):
    rows = make_edge_case_corpus()
    documents_df = with_conflicting_columns(
        create_text_df(cluster, rows), "kept", "digest"
    )
    actual_df = group_near_duplicates(
        documents_df, SimilarityConfig(3, 0.85, block_bytes=40_000)
    )
    assert_rows_equal(actual_df, brute_force_clusters(rows, 3, Fraction(85, 100)))


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = prose(Random(1), 300)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    documents_df = with_conflicting_columns(create_text_df(spark, rows), "row", "hash")
    expected = [(*row, *["clutter"] * 3) for row in (rows[0], *rows[3:])]
    assert_rows_equal(drop_near_duplicates(documents_df), expected)


def test_empty_input_returns_no_clusters(spark):
    assert group_near_duplicates(create_text_df(spark, [])).isEmpty()


def test_sample_document_clusters_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_matches_sql(
        text_duplicates(spark, str(data_dir)), data_dir, definitions.TEXT_DUPLICATES_SQL
    )


def test_connected_components_of_chain_and_star_with_low_memory_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    chain = Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
    ]
    actual_df = components.connected_components(
        create_df(session, components.EDGE_SCHEMA, edges)
    )
    assert_rows_equal(
        actual_df,
        [
            pair
            for pair in reference_connected_components(edges).items()
            if pair[0] != pair[1]
        ],
    )
