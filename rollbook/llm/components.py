"""Distributed connected components for graphs too large for a single machine.

Each iteration contracts the edges within a partition into stars, then connects every node's larger
neighbours to its smallest one (the large-star step of Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The edge count never grows, and the iteration count is logarithmic in
path length. Edges are partitioned by their larger endpoint, so a huge component is spread across
all tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.sizing import NARROW_ROW_BYTES, estimate_num_tasks
from rollbook.operators.graphs import is_star_forest
from rollbook.sources.folders import IterationCheckpointer

EDGE_SCHEMA = "high long, low long"
_LINKS_IN_MEMORY = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Reduce (`high`, `low`) edges to one edge from each node to the root of its component.
    The root is the component's smallest id and has no row of its own."""
    checkpointer = IterationCheckpointer(links.sparkSession)
    tasks = estimate_num_tasks(links.sparkSession, links.count() * NARROW_ROW_BYTES)
    links = checkpointer.store(_contract_edges, links, tasks)
    while not is_star_forest(links):
        min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
        rewired = links.join(min_neighbours, "low", "left").select(
            "high", F.coalesce("lowest", "low")
        )
        links = checkpointer.store(_contract_edges, rewired.toDF("high", "low"), tasks)
    return links


def merge_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply new edges in place to `roots`, which maps each index to its component's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract_edges(links: DataFrame, tasks: int) -> DataFrame:
    partitioned = (
        links.coalesce(tasks)
        .mapInArrow(_contract_partition, EDGE_SCHEMA)
        .repartition("high")
        .coalesce(tasks)
    )
    return partitioned.sortWithinPartitions("high").mapInArrow(
        _contract_partition, EDGE_SCHEMA
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = [np.empty((2, 0), np.int64)]
    for batch in batches:
        buffer.append(np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()]))
        if sum(links.shape[1] for links in buffer) >= _LINKS_IN_MEMORY:
            star_edges = _to_star_edges(np.hstack(buffer))
            # Keep the last id's edge buffered: the next batch may have more edges to merge with it.
            is_pending = star_edges[0] == buffer[-1][0, -1]
            buffer = [star_edges[:, is_pending]]
            yield pa.record_batch(list(star_edges[:, ~is_pending]), ["high", "low"])
    yield pa.record_batch(list(_to_star_edges(np.hstack(buffer))), ["high", "low"])


def _to_star_edges(links: np.ndarray) -> np.ndarray:
    ids, indices = np.unique(links, return_inverse=True)
    roots = np.arange(len(ids))
    merge_components(roots, *indices.reshape(2, -1))
    star_edges = np.stack([ids, ids[roots]])
    return star_edges[:, star_edges[0] != star_edges[1]]
