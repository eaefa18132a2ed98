"""Pack documents into fixed-length token sequences using bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Chunks that do not fill a sequence are then placed iteratively, with each
iteration processing all pending chunks at once:

1. Range-partition and sort pending chunks together with gaps (the free space in open sequences),
   by descending size.
2. In that order, a chunk's best fit is the closest preceding gap not taken by a larger chunk, as in
   bracket matching. A prefix sum, incremented for gaps and decremented for chunks, assigns both the
   same level. Chunks competing for the same gap are assigned levels by rank.
3. Within each level, assign each chunk to the gap directly before it, then reduce each gap by the
   size of its assigned chunks.

Each iteration opens only as many sequences as are provably needed. A gap has one slot for each time
the longest pending chunk fits in it, so short chunks do not need one iteration each. Only counts by
size and partition are collected to the driver, to carry the prefix sum across partitions.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    to_binary_array,
    concat_ranges,
    lengths_to_offsets,
    slice_text_batches,
)
from rollbook.llm.encoding import Encoder, Vocabulary
from rollbook.llm.sizing import NARROW_ROW_BYTES, estimate_num_tasks
from rollbook.llm.texts import select_id_and_text
from rollbook.sources.folders import IterationCheckpointer, materialize

# A chunk counts as short if at least this many chunks of its size fit in one sequence.
_SHORT = 4


class _Run(NamedTuple):
    """The gaps, or the waiting pieces, of one size in one partition of the sorted rows."""

    first: int
    partition: int
    size: int
    is_gap: bool
    rows: int


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int | None = None,
    id_dtype: str = "<u4",
) -> DataFrame:
    """Tokenize documents into chunks of `capacity` tokens; only the first chunk may be shorter.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (offset in the document), `length`
    and `ids` (packed as `id_dtype`). Null text is treated as empty and yields only `end_id`, or no
    chunk if `end_id` is None. Each row is a separate document, even if its ID is null or
    duplicated. Other columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in slice_text_batches(batches):
            ids, offsets = encoder.encode(batch["text"], end_id)
            token_counts = np.diff(offsets)
            chunk_counts = -(-token_counts // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            end = (
                token_counts[doc_idx]
                - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
            )
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(
                        ids.astype(id_dtype), lengths_to_offsets(length)
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(documents).mapInArrow(chunk_batches, schema)


def pack_best_fit(chunks: DataFrame, capacity: int) -> DataFrame:
    """Pack rows into sequences by `length`, adding `sequence_id` and `offset` columns.

    Each sequence holds at most `capacity` tokens, contiguous from offset 0. Sequence IDs are not
    consecutive. Rows of equal length, including duplicates, are placed in read order. Rows whose
    length is null, non-positive or above `capacity` are kept with nulls in both columns. Existing
    columns with those names are overwritten; all others pass through. Empty input returns no rows.
    """
    size = F.col("size")
    keyed = materialize(
        chunks.select(
            F.struct("*").alias("row"),
            F.zeroifnull(F.col("length").cast("long")).alias("size"),
            F.monotonically_increasing_id().alias("key"),
        )
    )
    is_partial = size.between(1, capacity - 1)
    partial = keyed.filter(is_partial)
    # Shared sequences get even IDs; sequences filled by a single chunk get odd IDs.
    shared = partial.join(
        _compute_placements(partial.select("key", "size"), capacity), "key"
    ).select("row", (F.col("sequence") * 2).alias("sequence_id"), "offset")
    full_or_invalid = keyed.filter(~is_partial).select(
        "row",
        F.when(size == capacity, F.col("key") * 2 + 1),
        F.when(size == capacity, 0),
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    packed = shared.union(full_or_invalid).select(
        row.withField("offset", F.col("offset")).alias("row")
    )
    return packed.select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids`, plus the `doc_ids` and
    `lengths` of its chunks for building attention masks during training."""
    chunk = F.struct("offset", "doc_id", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk)).alias("all")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.length").alias("lengths"),
    )


def _compute_placements(pending: DataFrame, capacity: int) -> DataFrame:
    """Compute the `sequence` and `offset` for each `key`.

    A state row is a gap if `key` is null, a pending chunk if `sequence` is null, and a chunk placed
    in the latest iteration if `offset` is not null.
    """
    null_long = F.lit(None).cast("long")
    states = [pending.withColumns({"sequence": null_long, "offset": null_long})]
    checkpointer = IterationCheckpointer(pending.sparkSession)
    new_seq_ids = range(0)
    active_count = pending.count()
    while True:
        tasks = estimate_num_tasks(
            pending.sparkSession, active_count * NARROW_ROW_BYTES
        )
        active = checkpointer.store(
            _range_partition_and_sort, states[-1].filter("offset IS NULL"), tasks
        )
        runs = _collect_runs(active, tasks)
        if all(run.is_gap for run in runs):
            return (
                reduce(DataFrame.union, states)
                .filter("offset IS NOT NULL")
                .drop("size")
            )
        min_size = min(run.size for run in runs if not run.is_gap)
        new_seq_ids = range(
            new_seq_ids.stop, new_seq_ids.stop + _min_new_sequences(runs, capacity)
        )
        next_state = _fill_gaps(
            _assign_levels(active, runs, new_seq_ids, capacity), capacity, tasks
        )
        states.append(
            materialize(next_state.filter(F.col("size") >= min_size).coalesce(tasks))
        )
        active_count = sum(run.rows for run in runs)


def _sweep_order(tiebreaker: str) -> list[Column | str]:
    """Return sort keys for descending size, with gaps before chunks of the same size."""
    return [F.desc("size"), F.desc("is_gap"), tiebreaker]


def _range_partition_and_sort(active: DataFrame, tasks: int) -> DataFrame:
    """Range-partition and sort rows, adding `partition` and a consecutive `position` within it.

    The result must be materialized: range boundaries are sampled and may change on recomputation.
    """
    row_id = F.coalesce("key", "sequence").alias("id")
    rows = active.select(
        "key", "size", "sequence", F.isnull("key").alias("is_gap"), row_id
    )
    order = _sweep_order("id")
    sorted_rows = (
        rows.repartitionByRange(*order).coalesce(tasks).sortWithinPartitions(*order)
    )
    position_cols = {
        "partition": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    return sorted_rows.withColumns(position_cols).drop("id")


def _collect_runs(active: DataFrame, tasks: int) -> list[_Run]:
    """Collect runs in sweep order. There are at most two per size, plus one per partition."""
    run_stats = active.groupBy("partition", "size", "is_gap").agg(
        F.min("position").alias("first"), F.count("*").alias("rows")
    )
    runs = [_Run(**row.asDict()) for row in run_stats.coalesce(tasks).collect()]
    return sorted(runs, key=lambda run: (-run.size, not run.is_gap, run.first))


def _min_new_sequences(runs: list[_Run], capacity: int) -> int:
    """Return a lower bound on the number of new sequences. For every size, chunks at least that
    large must fit into gaps at least that large, by both token count and chunk count.

    While long chunks are pending, sequences are opened only for the largest size class, because the
    remaining gaps may fit the other chunks.
    """
    gap_sizes = np.array([run.size for run in runs if run.is_gap], np.int64)
    gap_counts = np.array([run.rows for run in runs if run.is_gap], np.int64)
    min_per_sequence = min(capacity // run.size for run in runs if not run.is_gap)
    lower_bound = excess_tokens = num_chunks = 0
    for run in runs:
        excess_tokens += run.size * (-run.rows if run.is_gap else run.rows)
        per_sequence = capacity // run.size
        if not run.is_gap and (
            per_sequence == min_per_sequence or min_per_sequence >= _SHORT
        ):
            num_chunks += run.rows
            excess_chunks = num_chunks - int(gap_counts @ (gap_sizes // run.size))
            lower_bound = max(
                lower_bound,
                -(-excess_chunks // per_sequence),
                -(-excess_tokens // capacity),
            )
    return lower_bound


def _assign_levels(
    active: DataFrame, runs: list[_Run], new_seq_ids: range, capacity: int
) -> DataFrame:
    """Return one row per pending chunk and gap slot (including new sequences) with its `level`.

    Slots at levels the prefix sum never returns to are omitted, except for each gap's `top` slot.
    """
    spark = active.sparkSession
    new_gaps = spark.range(new_seq_ids.start, new_seq_ids.stop).select(
        F.col("id").alias("sequence"),
        (F.col("id") - new_seq_ids.stop).alias("position"),
        F.lit(-1).alias("partition"),
        F.lit(capacity).alias("size"),
        F.lit(True).alias("is_gap"),
    )
    runs = [_Run(-len(new_seq_ids), -1, capacity, True, len(new_seq_ids)), *runs]
    max_size = max(run.size for run in runs if not run.is_gap)
    steps = [max(run.size // max_size, 1) if run.is_gap else -1 for run in runs]
    prefix_sums = list(
        accumulate((step * run.rows for step, run in zip(steps, runs)), initial=0)
    )
    run_columns = {
        **dict(zip(_Run._fields, zip(*runs))),
        "step": steps,
        "carried": prefix_sums[:-1],
        "lowest_later": list(accumulate(reversed(prefix_sums[1:]), min))[::-1],
    }
    run_lookup = F.broadcast(spark.createDataFrame(pa.table(run_columns)))
    rows = active.unionByName(new_gaps, allowMissingColumns=True)
    prev_level = F.col("carried") + (F.col("position") - F.col("first")) * F.col("step")
    top_level = prev_level + F.greatest("step", F.lit(0))
    bottom_level = F.least(top_level, F.greatest(prev_level, "lowest_later") + 1)
    return rows.join(run_lookup, ["partition", "size", "is_gap"]).select(
        *("key", "size", "sequence", "is_gap", "position"),
        top_level.alias("top"),
        F.explode(F.sequence(bottom_level, top_level)).alias("level"),
    )


def _fill_gaps(levels: DataFrame, capacity: int, tasks: int) -> DataFrame:
    """Assign chunks to gaps and return the next state.

    Window partitions are bounded: a level has at most two rows per size, a sequence one per token.
    """
    is_gap = F.col("is_gap")
    size = F.col("size")
    order = _sweep_order("position")
    prev_gap = F.lag("sequence").over(Window.partitionBy("level").orderBy(*order))
    assigned = levels.withColumn("sequence", F.coalesce("sequence", prev_gap))
    matched = assigned.filter("level = top").coalesce(tasks)

    # Each unassigned chunk gets its own window partition. In all others, the gap sorts first.
    window = Window.partitionBy(F.coalesce("sequence", -1 - F.col("key"))).orderBy(
        *order
    )
    free_space = F.sum(F.when(is_gap, size).otherwise(-size))
    free_before = free_space.over(window.rowsBetween(Window.unboundedPreceding, -1))
    free_remaining = free_space.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return matched.select(
        "key",
        F.when(is_gap, free_remaining).otherwise(size).alias("size"),
        "sequence",
        (capacity - free_before).alias("offset"),
    )
