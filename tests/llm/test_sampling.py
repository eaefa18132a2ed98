"""Tests that bottom-k hash sampling matches a full sort without ranking all of a large group."""

import pytest
from pyspark.sql import functions as F

from rollbook.llm import sampling
from rollbook.llm.sampling import bottom_k_hashes
from tests.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def hashes(cluster):
    """Return a DataFrame with each hash appearing twice, heavily skewed toward one group."""
    key = F.col("id") % 20_000
    group = F.when(key < 3, "tiny").when(key < 300, "small").when(key > 310, "large")
    return cluster.range(40_000).select(
        group.alias("lang"), F.xxhash64(key).alias("hash")
    )


@pytest.mark.parametrize("size", [1, 100])
def test_bottom_k_matches_full_sort_and_prunes_candidates(hashes, size, monkeypatch):
    candidate_counts = []
    original_top_per_group = sampling.top_per_group

    def spy_top_per_group(df, *args):
        candidate_counts.append(df.filter("lang = 'large'").count())
        return original_top_per_group(df, *args)

    monkeypatch.setattr(sampling, "top_per_group", spy_top_per_group)
    distinct_rows = set(collect_sorted_rows(hashes))
    groups = (
        [row for row in distinct_rows if row[0] == name]
        for name in ("tiny", "small", "large")
    )
    expected = [row for group in groups for row in sorted(group)[:size]]
    assert_rows_equal(bottom_k_hashes(hashes, "lang", size), expected)
    assert size <= candidate_counts[0] < 3 * size + 100


def test_empty_input_returns_no_hashes(hashes):
    assert bottom_k_hashes(hashes.limit(0), "lang", 5).isEmpty()
