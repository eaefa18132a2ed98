"""Tests that packing is lossless, contiguous and as efficient as sequential best-fit decreasing."""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest

from rollbook.llm.packing import assemble_sequences, chunk_documents, pack_best_fit
from rollbook.sources.folders import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
    create_text_df,
    with_conflicting_columns,
)
from tests.samples import create_df


def collect_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, end = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and end <= capacity
    return sequences


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def test_packs_skewed_lengths_efficiently_across_partitions(cluster):
    rng = Random(0)
    lengths = [min(int(rng.lognormvariate(3, 0.9)) + 1, 100) for _ in range(2000)] + [
        37
    ] * 1000
    packed_rows = pack_best_fit(
        create_df(cluster, "length long", zip(lengths)), 100
    ).collect()
    assert Counter(row.length for row in packed_rows) == Counter(lengths)
    assert len(collect_sequences(packed_rows, 100)) <= 1.005 * best_fit_decreasing(
        lengths, 100
    )


def test_assigns_chunks_by_best_fit_and_resolves_conflicts_by_rank(spark):
    packed_df = pack_best_fit(
        create_df(spark, "length int", zip([55, 60, 70, 80, 30, 29, 20])), 100
    )
    sequences = collect_sequences(packed_df.collect(), 100).values()
    chunk_lengths = [[row.length for row in rows] for rows in sequences]
    assert sorted(chunk_lengths) == [[55], [60, 29], [70, 30], [80, 20]]


def test_packs_small_chunks_and_leaves_invalid_lengths_unassigned(spark):
    chunks_df = create_df(spark, "length int", zip([*[1] * 250, None, 0, -3, 101]))
    packed_rows = pack_best_fit(
        with_conflicting_columns(chunks_df, "offset", "size", "key", "row"), 100
    ).collect()
    assert {row.length for row in packed_rows if row.sequence_id is None} == {
        None,
        0,
        -3,
        101,
    }
    assert (
        len(collect_sequences([row for row in packed_rows if row.length == 1], 100))
        == 3
    )
    assert {(row.key, row["a.b"]) for row in packed_rows} == {("clutter", "clutter")}


def test_chunks_documents_remainder_first_and_assembles_sequences(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        prose(Random(0), 5000),
        "again",
        "again",
    ]
    doc_ids = [None, *range(len(texts) - 3), 99, 99]
    chunks_df = chunk_documents(
        create_text_df(spark, zip(doc_ids, texts)), vocabulary, 16, end_id=2
    )
    packed_df = materialize(pack_best_fit(chunks_df, 16))

    expected = []
    for doc_id, ids in zip(doc_ids, reference_token_ids(texts)):
        starts = [0, *range(len(ids) % 16 + 1, len(ids) + 1, 16)]
        chunks = np.split(np.array([*ids, 2], "<u4"), starts[1:])
        expected += [
            (doc_id, n, starts[n], len(ids), ids.tobytes())
            for n, ids in enumerate(chunks)
        ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)

    assert_rows_equal(
        assemble_sequences(packed_df).drop("lengths"),
        [
            (
                sequence_id,
                b"".join(row.ids for row in rows),
                [row.doc_id for row in rows],
            )
            for sequence_id, rows in collect_sequences(packed_df.collect(), 16).items()
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_input_without_tokens_returns_no_sequences(spark, vocabulary, rows):
    assert pack_best_fit(
        chunk_documents(create_text_df(spark, rows), vocabulary, 16), 16
    ).isEmpty()
