"""Tests that token IDs round-trip through the token store for both full and filtered reads."""

import shutil
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import functions as F

from rollbook.llm.queries import stored_token_ids
from rollbook.llm.token_store import ShardReader, read_token_store, write_token_store
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
    create_text_df,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(Random(n), 12) for n in range(600)),
    prose(Random(0), 40_000),
]
IDS = Random(1).sample(range(-500, 5000), len(TEXTS))
ROWS = [*zip(IDS, TEXTS), (None, "no id"), *[(7000, "delivered again")] * 300]


@pytest.fixture(scope="module")
def store(cluster, vocabulary, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "the [first] 100%"
    documents_df = with_conflicting_columns(
        create_text_df(cluster, ROWS), "start", "hash"
    ).repartition(3)
    write_token_store(documents_df, str(store_dir), vocabulary, end_id=2)
    return store_dir


@pytest.fixture(scope="module")
def expected():
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    token_arrays = [
        [*ids, 2] for ids in reference_token_ids(text for _, text in sorted_rows)
    ]
    return [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), ids, start in zip(
            sorted_rows, token_arrays, accumulate(map(len, token_arrays), initial=0)
        )
    ]


def get_index_entry(store, doc_id):
    [entry] = pq.read_table(
        store / "index", filters=[("doc_id", "=", doc_id)]
    ).to_pylist()
    return entry["shard"], entry["byte_offset"], [entry["n_bytes"]]


def test_reads_all_documents_in_order_and_ignores_orphaned_shard(
    spark, store, expected
):
    assert len(list(store.glob("shards/*.bin"))) > 1
    (store / "shards" / "00000000-lost-attempt.bin").write_bytes(b"half a shard")
    assert_rows_equal(read_token_store(spark, str(store)), expected)


def test_reads_selected_documents_via_index(spark, store, expected):
    selected_df = read_token_store(spark, str(store), F.col("doc_id").isin(IDS[::50]))
    assert_rows_equal(selected_df, [row for row in expected if row[0] in IDS[::50]])
    [ids] = ShardReader(store.as_uri()).read(*get_index_entry(store, IDS[9]))
    assert ids.tolist() == [*reference_token_ids([TEXTS[9]])[0], 2]


def test_dictionary_improves_compression_of_short_documents(store):
    short_doc_index = pq.read_table(
        store / "index", filters=[("doc_id", "in", IDS[10:600])]
    )
    token_buffers = (
        np.array(ids, "<u2").tobytes() for ids in reference_token_ids(TEXTS[10:600])
    )
    baseline_frames = map(zstandard.compress, token_buffers)
    assert sum(short_doc_index["n_bytes"].to_pylist()) < 0.9 * sum(
        map(len, baseline_frames)
    )


def test_shard_reader_rejects_mismatched_dictionary(store, tmp_path):
    store_copy = shutil.copytree(store, tmp_path / "copy")
    (store_copy / "dictionary.zstd").write_bytes(b"made up for the test")
    with pytest.raises(ValueError, match="dictionary"):
        ShardReader(store_copy.as_uri()).read(*get_index_entry(store_copy, IDS[9]))


def test_write_fails_if_store_exists(spark, store, vocabulary):
    with pytest.raises(FileExistsError):
        write_token_store(create_text_df(spark, []), str(store), vocabulary)


@pytest.mark.parametrize("rows", [[], [(5, None)]])
def test_handles_input_without_dictionary_training_data(spark, tmp_path, rows):
    create_text_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    eos_only_row = (5, 0, 1, zlib.crc32(b"\x02\0\0\0"))
    assert_rows_equal(
        stored_token_ids(spark, str(tmp_path)), [eos_only_row] * len(rows)
    )
