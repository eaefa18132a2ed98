"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result
is materialized as Parquet in the shared folder, so losing an executor recomputes at most part of
one stage. All stages but the last preserve their input columns, including arbitrary extra ones.
Every stage processes texts without truncation and returns no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.encoding import Vocabulary
from rollbook.llm.language import fit_language_model, filter_known_languages
from rollbook.llm.minhash import drop_near_duplicates
from rollbook.llm.mixing import mix_sources
from rollbook.llm.packing import chunk_documents, pack_best_fit
from rollbook.llm.queries import (
    END_ID,
    MIX_CONFIG,
    SEQUENCE_TOKENS,
    TOKENIZER,
    read_table,
)
from rollbook.llm.secret_scan import redact_secrets
from rollbook.session import build_session
from rollbook.sources.folders import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts in no known language.

    Texts that are null, empty or have no letters are dropped, as are all texts if no document is
    labelled. Nulls in other columns have no effect, and duplicate rows are kept or dropped together.
    """
    return filter_known_languages(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first per group.

    One row is kept per id. Rows with a null id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, keeping all rows, including duplicates and nulls.

    `n_chars` is set to the length of the redacted text, or null if the text is null.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Copies keep their document id.

    Null is a separate source, null text has zero words, and identical rows are sampled equally often.
    """
    return mix_sources(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    `ids` holds little-endian unsigned 16-bit integers. Every copy of a document is packed, even
    with a null id, and null or empty text yields only the end token. Other columns are dropped.
    """
    vocabulary = Vocabulary.load(TOKENIZER)
    chunks = chunk_documents(
        docs, vocabulary, SEQUENCE_TOKENS, END_ID, vocabulary.id_type
    )
    return pack_best_fit(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
