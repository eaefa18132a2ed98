"""Approximate nearest neighbour search by Euclidean distance, using a k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Adjacent leaves are
packed into shards of bounded size, and an oversized leaf is split across several. Each query is
routed to the shards of the leaves it probes, and those leaves are searched exactly. The probe count
is calibrated by computing brute-force ground truth for a sample of queries and increasing the count
until the target recall is reached.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.kmeans_tree import KMeansTree
from rollbook.llm.sampling import bounded_sample
from rollbook.llm.vectors import as_matrix, most_common_dimension, is_valid_vector
from rollbook.operators.ordering import top_per_group
from rollbook.sources.folders import materialize

_MATCH_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_QUERY_BATCH_SIZE = 256
_MIN_SAMPLES_PER_LEAF = 8
# Error bound for squared distances from a matrix product, relative to the squared norms.
_EPSILON = 1e-12


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """Materialized `rows` with their `leaf`, the leaf-to-shard mapping and the vector dimension."""

    tree: KMeansTree
    rows: DataFrame
    shards: dict[int, range]
    length: int


def build_index(
    vectors: DataFrame,
    leaf_size: int = 64,
    branching: int = 16,
    sample_size: int = 50_000,
    shard_size: int = 8192,
) -> VectorIndex:
    """Index every `vec_id` and `embedding`, fitting the tree on at most `sample_size` vectors.

    Leaves hold up to about `leaf_size` rows, or more if the sample is too small for that many
    leaves. Rows are skipped if their id is null, or if their vector is null, zero, has a null or
    non-finite component or differs from the most common dimension. Duplicate rows are indexed once,
    other columns are ignored, and empty input returns an empty index.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimension, total = most_common_dimension(valid_df, "embedding")
    distinct_df = materialize(
        valid_df.filter(F.size("embedding") == dimension).distinct()
    )
    sample = bounded_sample(distinct_df, sample_size, total).toArrow()["embedding"]
    per_leaf = max(leaf_size * len(sample) // max(total, 1), _MIN_SAMPLES_PER_LEAF)
    tree = KMeansTree.fit(
        as_matrix(sample) if len(sample) else np.empty(0), branching, per_leaf
    )

    @F.arrow_udf("int")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(as_matrix(embeddings)))

    indexed_df = materialize(distinct_df.withColumn("leaf", assign_leaf("embedding")))
    leaf_sizes = sorted(indexed_df.groupBy("leaf").count().collect())
    return VectorIndex(
        tree, indexed_df, _assign_shards(leaf_sizes, shard_size), dimension
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    calibration_queries: int = 200,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

    The score is the exact distance in double precision, with ties broken by the smaller id. Queries
    follow the same schema and validation rules as indexed rows; if several share an id, the
    smallest vector is used. Rows with the query's own id are excluded. If at most `k` other rows
    exist, all are returned.
    """
    valid_df = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.length
    )
    query_df = materialize(
        valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    # Only the smallest ids among identical vectors can be returned, so prune the other duplicates.
    candidates = top_per_group(index.rows, ["embedding"], ["vec_id"], k + 1).drop(
        "position"
    )
    candidates = materialize(candidates)
    sample_queries = bounded_sample(
        query_df, calibration_queries, query_df.count()
    ).toArrow()
    num_probes = _calibrate_probe_count(index, candidates, sample_queries, k, recall)
    ranked_df = _best(
        _search_shards(
            index, candidates, _build_probes(index, query_df, num_probes), k
        ),
        k,
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.isnotnull("vec_id") & is_valid_vector("embedding"))


def _assign_shards(
    leaf_sizes: list[tuple[int, int]], shard_size: int
) -> dict[int, range]:
    """Pack consecutive leaves into shards, splitting only leaves larger than `shard_size`."""
    shards, offset = {}, 0
    for leaf, size in leaf_sizes:
        first_shard = offset // shard_size
        shards[leaf] = range(first_shard, first_shard + -(-size // shard_size))
        offset += size
    return shards


def _best(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], ["score", "vec_id"], k, "rank")


def _calibrate_probe_count(
    index: VectorIndex, rows: DataFrame, sample_queries: pa.Table, k: int, recall: float
) -> int:
    """Return the number of leaves to probe for the sample to exceed `recall` by 2 standard errors.

    At least k + 1 leaves are probed, which guarantees enough rows for a full result.
    """

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _Shard(pa.table(batch)).nearest(sample_queries, k)

    true_leaves = defaultdict(list)
    for match in _best(rows.mapInArrow(search_brute_force, _MATCH_SCHEMA), k).collect():
        true_leaves[match.query_id].append(match.leaf)
    true_ranks = []
    for query in sample_queries.to_pylist():
        if query["vec_id"] in true_leaves:
            order = _probe_order(index.tree, index.shards, np.array(query["embedding"]))
            leaf_ranks = {leaf: rank for rank, leaf in enumerate(order, 1)}
            true_ranks.append(
                np.array([leaf_ranks[leaf] for leaf in true_leaves[query["vec_id"]]])
            )

    num_probes = k + 1
    while true_ranks and num_probes < len(index.shards):
        recalls = np.array([np.mean(ranks <= num_probes) for ranks in true_ranks])
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
            break
        num_probes = math.ceil(num_probes * 1.1)
    return num_probes


def _probe_order(
    tree: KMeansTree, shards: dict[int, range], query: np.ndarray
) -> Iterator[int]:
    return (leaf for leaf in tree.best_bins(query) if leaf in shards)


def _build_probes(index: VectorIndex, queries: DataFrame, num_probes: int) -> DataFrame:
    """Return one row per query and target `shard`, with the `leaves` to probe in that shard."""
    tree, shards = index.tree, index.shards
    route_type = pa.list_(
        pa.struct({"shard": pa.int64(), "leaves": pa.list_(pa.int32())})
    )

    def route(query: np.ndarray) -> list[tuple[int, list[int]]]:
        leaves_by_shard = defaultdict(list)
        for leaf in islice(_probe_order(tree, shards, query), num_probes):
            for shard in shards[leaf]:
                leaves_by_shard[shard].append(leaf)
        return list(leaves_by_shard.items())

    @F.arrow_udf("array<struct<shard: long, leaves: array<int>>>")
    def route_queries(embeddings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([route(q)], route_type) for q in as_matrix(embeddings)]
        )

    return queries.select("*", F.inline(route_queries("embedding")))


def _search_shards(
    index: VectorIndex, rows: DataFrame, probes: DataFrame, k: int
) -> DataFrame:
    """Search each shard. A task holds one shard in memory at a time and streams its queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_shard_id = loaded_shard = None
        for (shard_id, is_query), runs in groupby(_split_into_runs(batches), _run_key):
            if not is_query:
                loaded_shard_id = shard_id
                loaded_shard = _Shard(pa.Table.from_batches(runs))
            elif shard_id == loaded_shard_id:
                for queries in runs:
                    yield from loaded_shard.nearest(pa.table(queries), k)

    spans = [(leaf, shards.start, len(shards)) for leaf, shards in index.shards.items()]
    layout = rows.sparkSession.createDataFrame(
        spans, "leaf int, first long, parts long"
    )
    shard = F.col("first") + F.pmod(F.xxhash64("vec_id", "embedding"), "parts")
    sharded_df = rows.join(F.broadcast(layout), "leaf").select(
        *rows.columns, shard.alias("shard")
    )
    combined_df = sharded_df.unionByName(probes, allowMissingColumns=True)
    shuffled_df = combined_df.withColumn("is_query", F.isnull("leaf")).repartition(
        "shard"
    )
    return shuffled_df.sortWithinPartitions("shard", "is_query").mapInArrow(
        search, _MATCH_SCHEMA
    )


def _run_key(run: pa.RecordBatch) -> tuple[int, bool]:
    return run["shard"][0].as_py(), run["is_query"][0].as_py()


def _split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted batches wherever `shard` or `is_query` changes."""
    for batch in batches:
        key = batch["shard"].to_numpy() * 2 + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        boundaries = np.flatnonzero(np.diff(key)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


class _Shard:
    """Indexed rows held in a task's memory."""

    def __init__(self, rows: pa.Table):
        self._ids = rows["vec_id"].to_numpy()
        self._leaves = rows["leaf"].to_numpy()
        self._points = as_matrix(rows["embedding"])
        self._norms = np.square(self._points).sum(axis=1)

    def nearest(self, queries: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
        """Yield each query's `k` nearest rows, restricted to its `leaves` if that column exists."""
        for batch in queries.to_batches(_QUERY_BATCH_SIZE):
            if len(batch):
                yield self._nearest_to(batch, k)

    def _nearest_to(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = as_matrix(queries["embedding"])
        allowed = query_ids[:, None] != self._ids
        if "leaves" in queries.column_names:
            allowed &= [
                np.isin(self._leaves, leaves.values) for leaves in queries["leaves"]
            ]

        # Select candidates with a matrix product, then rerank them by exact distance.
        approx_scores = np.where(
            allowed, self._norms - 2 * query_vectors @ self._points.T, np.inf
        )
        kth = min(k, len(self._ids)) - 1
        error = _EPSILON * (self._norms.max() + np.square(query_vectors).sum(axis=1))
        bound = np.partition(approx_scores, kth, axis=1)[:, kth] + error
        indices, scores = [], []
        for query, is_candidate in zip(
            query_vectors, allowed & ~(approx_scores > bound[:, None])
        ):
            distances = np.sqrt(
                np.square(self._points[is_candidate] - query).sum(axis=1)
            )
            top_k = np.lexsort([self._ids[is_candidate], distances])[:k]
            indices.append(np.flatnonzero(is_candidate)[top_k])
            scores.append(distances[top_k])
        flat_indices = np.concatenate(indices)
        return pa.record_batch(
            {
                "query_id": np.repeat(query_ids, list(map(len, indices))),
                "vec_id": self._ids[flat_indices],
                "leaf": self._leaves[flat_indices],
                "score": np.concatenate(scores),
            }
        )
