"""Tests that source targets match a reference budget allocation and that sampling follows them."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_copies,
    compute_source_targets,
)
from rollbook.llm.queries import MIX_CONFIG
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns
from tests.samples import create_df

SCHEMA = "doc_id long, text string, source string"
DOC_COUNTS_BY_SOURCE = {
    "": 40,
    "B": 900,
    "a": 3000,
    "b": 30,
    "é": 1500,
    "😀": 700,
    None: 1200,
}
ROWS = [
    *(
        (f"{'word ' * (1 + n % 5)}", source)
        for source, n in DOC_COUNTS_BY_SOURCE.items()
        for n in range(n)
    ),
    (None, "silent"),
    (" \t\x0b\r\n", "silent"),
    ("no\u00a0break\x1cinside " * 400, "a"),
]
ROWS = [
    *((doc_id, *row) for doc_id, row in enumerate(ROWS)),
    *[(None, "twice", "a")] * 2,
]


def count_words(text):
    return len((text or "").encode().split())


def reference_budget_allocation(sizes, weights, budget, max_rate):
    targets = {}
    while unallocated := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        scale = (budget * sizes.total() - sum(targets.values())) / sum(
            map(weights.get, unallocated)
        )
        capped = [
            source
            for source in unallocated
            if scale * weights[source] > max_rate * sizes[source]
        ]
        targets |= {source: max_rate * sizes[source] for source in capped}
        if not capped:
            targets |= {source: scale * weights[source] for source in unallocated}
    return targets


@pytest.fixture(scope="module")
def planned(cluster):
    return plan_copies(create_df(cluster, SCHEMA, ROWS), MIX_CONFIG).collect()


def test_caps_targets_and_redistributes_excess_by_weight(planned):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_budget_allocation(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 3)), 1.5, 2
    )
    assert len(planned) == len(ROWS)
    for document, size, copies, source_size, target in planned:
        assert (size, source_size) == (
            count_words(document.text),
            sizes[document.source],
        )
        assert target == pytest.approx(targets[document.source])
        rate = target / source_size if source_size else 0
        assert math.floor(rate) <= copies <= math.ceil(rate)


def test_sampled_source_sizes_are_within_tolerance_of_targets(planned):
    for source in DOC_COUNTS_BY_SOURCE:
        rows = [row for row in planned if row.document.source == source]
        max_stddev = math.sqrt(sum(row.size**2 for row in rows)) / 2
        assert (
            abs(sum(row.size * row.copies for row in rows) - rows[0].target)
            <= 3 * max_stddev
        )


def test_emits_copies_with_all_columns_regardless_of_partitioning(
    spark, planned, capsys
):
    documents_df = with_conflicting_columns(
        create_df(spark, SCHEMA, ROWS[::-1]), "size", "copies", "name", "document"
    )
    mixed_df = mix_sources(documents_df.repartition(3), MIX_CONFIG)
    assert mixed_df.columns == documents_df.columns
    expected = [
        (*row.document, *["clutter"] * 5) for row in planned for _ in range(row.copies)
    ]
    assert_rows_equal(mixed_df, expected)
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_named_weights_with_infeasible_budget(spark):
    rows = [("a", 10), ("b", 90), (None, 20), ("a", None)]
    documents_df = create_df(spark, "source string, tokens int", rows)
    targets_df = compute_source_targets(
        documents_df, MixConfig({"a": 1, None: 0.5}, 1, 3), F.col("tokens")
    )
    assert_rows_equal(
        targets_df.select("source", "target"), [("a", 30.0), ("b", 0.0), (None, 60.0)]
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(create_df(spark, SCHEMA, []), MIX_CONFIG).isEmpty()


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": -2}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)
