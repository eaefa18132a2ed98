"""Tests for length histogram statistics against direct counts over the tokenized documents."""

from random import Random

import numpy as np
import pytest

from rollbook.llm.lengths import length_histogram, length_quantiles, truncated_totals
from rollbook.sources.folders import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
    create_text_df,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *(prose(Random(n), n % 17) for n in range(87)),
    prose(Random(0), 50_000),
]


@pytest.fixture(scope="module")
def lengths():
    return np.array([len(ids) for ids in reference_token_ids(TEXTS)])


@pytest.fixture(scope="module")
def histogram(cluster, vocabulary):
    documents_df = create_text_df(
        cluster, [(None, text) for text in TEXTS]
    ).repartition(2)
    input_df = with_conflicting_columns(documents_df, "n_tokens", "documents")
    return materialize(length_histogram(input_df, vocabulary))


def test_histogram_has_count_and_suffix_sums_per_length(histogram, lengths):
    def build_expected_row(length):
        longer = lengths[lengths > length]
        sums = len(longer), longer.sum(), lengths.clip(max=length).sum()
        cdf = float(np.mean(lengths <= length))
        return (
            length,
            np.sum(lengths == length),
            *sums,
            cdf,
            len(lengths),
            lengths.sum(),
        )

    assert_rows_equal(
        histogram,
        [
            [np.array(value).item() for value in build_expected_row(n)]
            for n in set(lengths)
        ],
    )


def test_quantiles_are_exact_including_at_rank_boundaries(histogram, lengths):
    sorted_lengths = sorted(lengths.tolist())
    assert len(sorted_lengths) == 100
    expected = {
        0.0: sorted_lengths[0],
        0.07: sorted_lengths[6],
        0.555: sorted_lengths[55],
        1.0: sorted_lengths[99],
    }
    assert dict(length_quantiles(histogram, list(expected)).collect()) == expected


def test_computes_truncated_totals_for_any_context_limit(histogram, lengths):
    def build_expected_row(limit):
        retained_tokens = int(lengths.clip(max=limit).sum())
        return (
            limit,
            int(np.sum(lengths > limit)),
            retained_tokens,
            int(lengths.sum()) - retained_tokens,
        )

    limits = [0, 1, 7, 8, 1024, int(lengths.max()), 10**9]
    assert_rows_equal(
        truncated_totals(histogram, limits), map(build_expected_row, limits)
    )


def test_empty_input_returns_empty_histogram(spark, vocabulary):
    assert length_histogram(create_text_df(spark, []), vocabulary).isEmpty()
