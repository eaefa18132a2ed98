"""Near-duplicate detection with circulant MinHash, LSH banding and exact Jaccard verification.

Two documents are a candidate pair if their signatures match in a full band, i.e. share a bucket.
Every candidate pair is either connected transitively or compared on its full shingle sets, without
materializing pairs or capping bucket sizes:

1. Documents with identical shingle sets are linked to the smallest id, which represents them in
   later steps.
2. The remaining documents are grouped by the smallest id they share a bucket with (the anchor) and
   split into blocks of bounded size. A task compares the candidates within a block, skipping pairs
   that are already connected. This resolves a near-duplicate group of any size in linear time.
3. If a bucket still spans several components, its documents are replicated to the blocks where
   that bucket contains another component, and compared there.

Intermediate results are materialized in the shared folder. Joins on buckets and groups are regular
joins that rely on adaptive query execution to split skewed keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import lengths_to_offsets, slice_text_batches
from rollbook.llm.components import EDGE_SCHEMA, connected_components
from rollbook.llm.shingles import CirculantMinHash, iter_shingle_sets
from rollbook.llm.sizing import estimate_num_tasks
from rollbook.llm.texts import select_id_and_text
from rollbook.operators.ordering import top_per_group
from rollbook.session import default_settings
from rollbook.sources.folders import materialize

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, n_bytes long, digest binary, buckets array<long>"
)
# Per-document overhead added to the text size, which also bounds a block's document count.
_DOCUMENT_BYTES = 2048
# Replicate one in N documents to a second block of its group, to connect the blocks.
_SECOND_BLOCK_ONE_IN = 8
_EDGES_PER_BATCH = 10_000
# Every step is materialized, so its shuffle files can be cleaned up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    `miss_rate` is the probability that a pair exactly at `threshold` shares no bucket; it drops
    quickly for more similar pairs. `block_bytes` bounds the text a task holds in memory and does
    not affect results.
    """

    words_per_shingle: int = 5
    threshold: float = 0.8
    rows_per_band: int = 8
    miss_rate: float = 1e-5
    seed: int = 0
    block_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.words_per_shingle > 0
        ):
            raise ValueError(
                "threshold and miss rate must be shares, and shingles must have words"
            )

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component) and `kept` (whether the row has that id).

    Full texts are compared. Null texts and texts with no words never match. Rows that share an id
    are treated as one document with the edges of all its texts. A row with a null id never matches,
    has no component and is kept. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(documents)
    with default_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sketches = materialize(_compute_sketches(texts, config))
        components = _find_components(sketches, texts, config).toDF(
            "doc_id", "smallest"
        )
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"),
        F.isnull("smallest").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from `group_near_duplicates`, breaking ties
    by the smallest text hash. All columns are preserved."""
    groups = group_near_duplicates(documents, config)
    duplicate_ids = materialize(groups.filter("NOT kept").select("doc_id").distinct())
    keyed_df = documents.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("hash"),
        F.struct("*").alias("row"),
    )
    deduped_df = top_per_group(keyed_df, ["doc_id"], ["hash"], 1).join(
        duplicate_ids, "doc_id", "anti"
    )
    return deduped_df.select("row.*").union(documents.filter(F.isnull("doc_id")))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(config.bands, config.rows_per_band, config.seed)
        for batch in slice_text_batches(batches):
            shingle_sets = list(
                iter_shingle_sets(batch["text"], config.words_per_shingle)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": pa.array(
                        map(minhash.buckets, shingle_sets), pa.list_(pa.int64())
                    ),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _find_components(
    sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    valid_df = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    total_bytes = valid_df.agg(F.sum(F.col("n_bytes") + _DOCUMENT_BYTES)).first()[0]
    num_tasks = estimate_num_tasks(sketches.sparkSession, total_bytes or 0)
    by_digest = valid_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("n_bytes").alias("n_bytes"),
        F.any_value("buckets").alias("buckets"),
        F.count("*").alias("copies"),
    )
    distinct_df = _coalesce_and_materialize(by_digest, num_tasks)
    canonical_ids = distinct_df.filter("copies > 1").select(
        "digest", F.col("doc_id").alias("low")
    )
    exact_edges = valid_df.join(canonical_ids, "digest").select(
        F.col("doc_id").alias("high"), "low"
    )

    members = _coalesce_and_materialize(_find_shared_buckets(distinct_df), num_tasks)
    candidates = _coalesce_and_materialize(
        _assign_blocks(members, distinct_df, texts, config.block_bytes, num_tasks),
        num_tasks,
    )
    intra_block_edges = _verify_candidates(
        _build_intra_block_candidates(candidates), config, num_tasks
    )
    components = connected_components(
        _coalesce_and_materialize(exact_edges, num_tasks).union(intra_block_edges)
    )

    cross_block_candidates = _build_cross_block_candidates(
        members, candidates, components, num_tasks
    )
    cross_block_edges = _verify_candidates(cross_block_candidates, config, num_tasks)
    if cross_block_edges.isEmpty():
        return components
    return connected_components(components.union(cross_block_edges))


def _coalesce_and_materialize(df: DataFrame, num_tasks: int) -> DataFrame:
    return materialize(df.coalesce(num_tasks))


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id` and the bucket's `lowest` id for multi-document buckets."""
    entries = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("lowest"), F.count("*").alias("n")
    )
    return entries.join(sizes.filter("n > 1").drop("n"), "bucket")


def _assign_blocks(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    block_bytes: int,
    num_tasks: int,
) -> DataFrame:
    """Return each candidate's text, buckets, `anchor` and its group's block count (`parts`)."""
    anchors = members.groupBy("doc_id").agg(F.min("lowest").alias("anchor"))
    anchored_df = _coalesce_and_materialize(
        sketches.drop("digest", "copies").join(anchors, "doc_id"), num_tasks
    )
    num_blocks = F.ceil(F.sum(F.col("n_bytes") + _DOCUMENT_BYTES) / block_bytes).alias(
        "parts"
    )
    grouped_df = anchored_df.join(
        anchored_df.groupBy("anchor").agg(num_blocks), "anchor"
    )
    return grouped_df.drop("n_bytes").join(texts, "doc_id")


def _primary_part() -> Column:
    return F.pmod(F.xxhash64("doc_id"), "parts")


def _build_intra_block_candidates(candidates: DataFrame) -> DataFrame:
    """Assign each document to its primary block, replicating a sample to a second block and each
    anchor to every block in its group."""
    second_part = F.pmod(
        F.xxhash64("doc_id", "anchor"), F.col("parts") * _SECOND_BLOCK_ONE_IN
    )
    target_parts = (
        F.when(
            F.col("doc_id") == F.col("anchor"), F.sequence(F.lit(0), F.col("parts") - 1)
        )
        .when(
            second_part < F.col("parts"),
            F.array_distinct(F.array(_primary_part(), second_part)),
        )
        .otherwise(F.array(_primary_part()))
    )
    replicated_df = candidates.withColumn("part", F.explode(target_parts))
    group_key = F.xxhash64("anchor", "part")
    return replicated_df.withColumns(
        {"meeting": group_key, "component": F.col("doc_id")}
    )


def _build_cross_block_candidates(
    members: DataFrame, candidates: DataFrame, components: DataFrame, num_tasks: int
) -> DataFrame:
    """Group by block pair the documents that share a bucket across both blocks and components.

    Members of a bucket's largest component are joined only to blocks that contain other components,
    which avoids a self-join of an already resolved duplicate group.
    """
    primary_blocks = candidates.select(
        "doc_id", F.xxhash64("anchor", _primary_part()).alias("block")
    )
    assignments = primary_blocks.distinct().join(
        components.toDF("doc_id", "smallest"), "doc_id", "left"
    )
    component = F.coalesce("smallest", "doc_id").alias("component")
    joined_df = members.join(assignments, "doc_id").select(
        "bucket", "doc_id", "block", component
    )
    entries = _coalesce_and_materialize(joined_df, num_tasks)
    largest = F.max(F.struct("count", "component")).component.alias("largest")
    by_bucket = entries.groupBy("bucket", "component").count().groupBy("bucket")
    unresolved_buckets = by_bucket.agg(largest, F.count("*").alias("n")).filter("n > 1")
    in_largest = (F.col("component") == F.col("largest")).alias("inside")
    entries = _coalesce_and_materialize(
        entries.join(unresolved_buckets, "bucket").select(*entries.columns, in_largest),
        num_tasks,
    )

    target_blocks = entries.groupBy("bucket", F.col("block").alias("host")).agg(
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "only"
        ),
        F.array_distinct(F.array(F.lit(False), ~F.bool_and("inside"))).alias(
            "welcomes"
        ),
    )
    target_keys = target_blocks.select(
        "bucket", "host", "only", F.explode("welcomes").alias("inside")
    )
    matched_df = entries.join(target_keys, ["bucket", "inside"]).filter(
        "host <> block AND only IS DISTINCT FROM component"
    )
    group_key = F.xxhash64(F.least("block", "host"), F.greatest("block", "host")).alias(
        "meeting"
    )
    return (
        matched_df.select("doc_id", "component", group_key)
        .distinct()
        .join(candidates, "doc_id")
    )


class _Candidate(NamedTuple):
    meeting: int
    component: int
    buckets: np.ndarray
    shingles: np.ndarray


def _verify_candidates(
    candidates: DataFrame, config: SimilarityConfig, num_tasks: int
) -> DataFrame:
    """Materialize edges between the components of similar documents in each `meeting` group."""
    threshold = Fraction(str(config.threshold)).limit_denominator(10**6)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, group in groupby(
            _iter_candidates(batches, config), lambda candidate: candidate.meeting
        ):
            edges += _find_similarity_edges(list(group), threshold)
            if len(edges) >= _EDGES_PER_BATCH:
                yield _to_edge_batch(edges)
                edges = []
        yield _to_edge_batch(edges)

    input_df = candidates.select("meeting", "component", "doc_id", "buckets", "text")
    sorted_df = (
        input_df.repartition("meeting")
        .coalesce(num_tasks)
        .sortWithinPartitions(*input_df.columns)
    )
    return materialize(sorted_df.mapInArrow(verify, EDGE_SCHEMA))


def _iter_candidates(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[_Candidate]:
    """Yield the sorted candidates with their shingle sets, skipping empty sets and duplicates."""
    previous = None
    for batch in slice_text_batches(batches):
        buckets = batch["buckets"].flatten().to_numpy().reshape(len(batch), -1).copy()
        shingle_sets = iter_shingle_sets(batch["text"], config.words_per_shingle)
        keys = batch["meeting"].to_pylist(), batch["component"].to_pylist()
        for candidate in map(_Candidate, *keys, buckets, shingle_sets):
            is_duplicate = previous is not None and all(
                map(np.array_equal, candidate, previous)
            )
            if len(candidate.shingles) and not is_duplicate:
                yield candidate
            previous = candidate


def _find_similarity_edges(
    candidates: list[_Candidate], threshold: Fraction
) -> set[tuple[int, int]]:
    """Return edges between components, comparing each candidate with the earlier ones that share
    a bucket with it and are not yet connected to it."""
    initial_labels = np.array([candidate.component for candidate in candidates])
    labels = initial_labels.copy()
    buckets = np.stack([candidate.buckets for candidate in candidates])
    sizes = np.array([len(candidate.shingles) for candidate in candidates])
    encoded = pa.array(
        np.concatenate([c.shingles for c in candidates])
    ).dictionary_encode()
    shingle_sets = np.split(encoded.indices.to_numpy(), lengths_to_offsets(sizes)[1:-1])
    shingle_mask = np.zeros(len(encoded.dictionary), bool)

    def meets_threshold(overlap: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
        union = sizes[i] + sizes[others] - overlap
        return overlap * threshold.denominator >= union * threshold.numerator

    for i in range(1, len(candidates)):
        pending = np.flatnonzero(labels[:i] != labels[i])
        pending = pending[
            meets_threshold(np.minimum(sizes[i], sizes[pending]), i, pending)
        ]
        pending = pending[(buckets[pending] == buckets[i]).any(axis=1)]
        shingle_mask[shingle_sets[i]], batch_size = True, 2
        while len(pending):
            batch, pending, batch_size = (
                pending[:batch_size],
                pending[batch_size:],
                batch_size * 8,
            )
            hits = shingle_mask[
                np.concatenate([shingle_sets[j] for j in batch.tolist()])
            ]
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            if len(matches := batch[meets_threshold(overlap, i, batch)]):
                merged_labels = np.append(labels[matches], labels[i])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
                pending = pending[labels[pending] != labels[i]]
        shingle_mask[shingle_sets[i]] = False
    changed = labels != initial_labels
    return set(zip(initial_labels[changed].tolist(), labels[changed].tolist()))


def _to_edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["high", "low"]
    )
