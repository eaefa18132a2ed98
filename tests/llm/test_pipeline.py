"""Tests for each stage of the corpus pipeline. The texts and the credential are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import load_reference_tokenizer, prose, with_conflicting_columns
from tests.samples import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = {doc_id: prose(Random(doc_id), 300 if doc_id else 5000) for doc_id in range(30)}
LEAKY = f"{prose(Random(40), 300)} password = MadeUp12345"
DIRTY = {
    40: LEAKY,
    41: CLEAN[1],
    42: f"{CLEAN[2]} lo",
    43: None,
    44: "",
    45: "жи ву да ст " * 40,
}


def write_documents(spark, data_dir, rows):
    documents_df = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "size", "kept", "length", "rejected"
    )
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    return documents_df.dtypes


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    data_dir = tmp_path_factory.mktemp("corpus")
    stage_dfs = []
    original_materialize = corpus_pipeline.materialize
    rows = [
        (n, text, "ka", ["a", "b", None][n % 3], len(text)) for n, text in CLEAN.items()
    ]
    rows += [rows[3], *((n, text, None, "a", None) for n, text in DIRTY.items())]
    input_dtypes = write_documents(spark, data_dir, rows)

    def spy_materialize(df):
        stage_dfs.append(original_materialize(df))
        return stage_dfs[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "materialize", spy_materialize)
        assert corpus_pipeline.run(spark, str(data_dir)) is stage_dfs[-1]
    assert all(df.dtypes == input_dtypes for df in stage_dfs[:-1])
    return {
        name: df.collect() for (name, _), df in zip(corpus_pipeline.STAGES, stage_dfs)
    }


def test_drops_rejected_texts_and_duplicates_and_keeps_clean_documents(stages):
    assert sorted(row.doc_id for row in stages["language_id"]) == sorted(
        [*CLEAN, 3, 40, 41, 42]
    )
    assert sorted(row.doc_id for row in stages["near_dedup"]) == [*CLEAN, 40]


def test_redacts_secret_and_preserves_other_text(stages):
    redacted = {40: LEAKY.replace("MadeUp12345", "[REDACTED]")}
    assert {row.doc_id: row.text for row in stages["secret_scan"]} == CLEAN | redacted
    assert all(row.n_chars == len(row.text) for row in stages["secret_scan"])


def test_packs_every_sampled_copy_without_token_loss(stages):
    copy_counts = Counter(row.doc_id for row in stages["source_mix"])
    assert set(copy_counts.values()) == {1, 2}
    chunk_counts = Counter(
        (row.doc_id, row.piece, row.ids) for row in stages["best_fit_packing"]
    )
    assert all(
        count == copy_counts[doc_id] for (doc_id, _, _), count in chunk_counts.items()
    )
    tokenizer = load_reference_tokenizer()
    for row in stages["source_mix"]:
        token_bytes = b"".join(
            ids for doc_id, _, ids in sorted(chunk_counts) if doc_id == row.doc_id
        )
        *ids, end_id = np.frombuffer(token_bytes, "<u2").tolist()
        assert (tokenizer.decode(ids), end_id) == (row.text, 2)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
