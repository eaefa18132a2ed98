"""Queries that run each corpus operator with standard settings on a table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.encoding import Vocabulary
from rollbook.llm.extraction import extract_main_text
from rollbook.llm.grid_join import group_similar_vectors
from rollbook.llm.language import fit_language_model, identify_languages
from rollbook.llm.lengths import length_histogram
from rollbook.llm.minhash import SimilarityConfig, group_near_duplicates
from rollbook.llm.mixing import MixConfig, plan_copies
from rollbook.llm.neighbours import build_index, find_nearest_neighbours
from rollbook.llm.packing import chunk_documents, pack_best_fit
from rollbook.llm.secret_scan import GENERIC_RULES, find_secrets
from rollbook.llm.token_store import read_token_store, write_token_store
from rollbook.sources.folders import escape_glob, scratch_folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_rate=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.93) and duplicate group."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked `held_out` from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_language_model(documents.filter(~is_held_out))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per generic kind, a digest of those spans, and all spans
    formatted as `kind:start:end`. Secret values are not included in the output."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled (`taken`) per document for a data mix. Source weights
    cycle through 3, 1, 2, the budget is 150% of the corpus, and no source exceeds two epochs.
    """
    return plan_copies(read_table(spark, data_dir, "documents"), MIX_CONFIG).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store in the shared scratch directory, then read it back and
    return each document's offset, token count and checksum."""
    store_dir = scratch_folder(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_store(documents, store_dir, Vocabulary.load(TOKENIZER), END_ID)
    stored = read_token_store(spark, store_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token length's document count, quantile and retention at that context limit."""
    return length_histogram(
        read_table(spark, data_dir, "documents"), Vocabulary.load(TOKENIZER)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours (excluding self) of each vector with an ID divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's placement and checksum."""
    documents = read_table(spark, data_dir, "documents")
    chunks = chunk_documents(
        documents, Vocabulary.load(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(checksummed, SEQUENCE_TOKENS)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of three-word shingles."""
    config = SimilarityConfig(words_per_shingle=3, threshold=0.85)
    return group_near_duplicates(read_table(spark, data_dir, "documents"), config)
