"""Streaming sinks for warehouse tables. Each stores a batch exactly once, even if it is retried.

Every function processes the available data and returns; the next call resumes from the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollbook.session import (
    BOUNDED_SPLIT_SETTINGS,
    SMALL_SPLIT_SETTINGS,
    bounded_tasks,
    default_settings,
    get_shuffle_partitions,
)
from rollbook.sources.folders import (
    glob_paths,
    materialize,
    staging_folder,
    temporary_scratch,
)
from rollbook.sources.warehouse import Table, Warehouse

Transform = Callable[[DataFrame], DataFrame]

_STREAM_SETTINGS = {
    **SMALL_SPLIT_SETTINGS,
    # State grows with the number of courses and files, so it is kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A megabyte of workbooks takes a second to decode, so use smaller partitions than the default.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.parquet.compression.codec": "zstd",
}
# With one open writer per partition, a task need not sort its rows first. File names yield at most
# 201 distinct years; above the writer limit, Spark falls back to sorting the remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "256"}
# Writers buffer one row group per open file in memory, and readers cannot split a row group.
_SMALL_ROW_GROUP_SETTINGS = {"parquet.block.size": str(8 * 2**20)}
# By default, Spark launches one listing task for each file in a batch.
_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def append_to(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Append a stream to a table. The file sink's metadata log hides output from failed batches."""
    warehouse.declare(table, rows.schema)
    name = warehouse.name_of(table)
    checkpoint = warehouse.checkpoint_of(table)
    write_options = {
        "format": "parquet",
        "partitionBy": list(table.partition_by) or None,
    }
    settings = _SMALL_ROW_GROUP_SETTINGS | (
        _CONCURRENT_WRITER_SETTINGS if table.partition_by else {}
    )
    with default_settings(rows.sparkSession, settings):
        _run_stream_to_completion(
            rows, checkpoint, lambda writer: writer.toTable(name, **write_options)
        )


def append_to_folder(rows: DataFrame, folder: str, checkpoint: str) -> None:
    """Append a stream to a Parquet folder that is not a warehouse table."""
    _run_stream_to_completion(
        rows, checkpoint, lambda writer: writer.start(folder, format="parquet")
    )


def for_each_batch(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call `write_batch` with each micro-batch and its id, using the table's checkpoint location."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(batch.sparkSession):
            write_batch(batch, batch_id)

    def start(writer: DataStreamWriter) -> StreamingQuery:
        return writer.outputMode(mode).foreachBatch(process_batch).start()

    _run_stream_to_completion(rows, warehouse.checkpoint_of(table), start)


def for_each_bounded_batch(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run `for_each_batch` with bounded task sizes, for callbacks that sort or group full rows."""

    def write_bounded_batch(batch: DataFrame, batch_id: int) -> None:
        with bounded_tasks(batch):
            write_batch(batch, batch_id)

    # Set the split size here: input splits are already planned when `write_batch` gets the batch.
    with default_settings(rows.sparkSession, BOUNDED_SPLIT_SETTINGS):
        for_each_batch(warehouse, table, rows, write_bounded_batch)


def publish_totals(
    warehouse: Warehouse, table: Table, totals: DataFrame, key: str
) -> None:
    """Upsert a streaming aggregate into a table by `key`. Each batch contains only updated rows.

    There is no watermark: a report may arrive years after its term and must still be counted.
    """
    warehouse.declare(table, totals.schema)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            batch = materialize(batch)
            batch = batch.unionByName(warehouse.read(table).join(batch, key, "anti"))
        warehouse.replace(table, batch)

    for_each_batch(warehouse, table, totals, upsert_batch, mode="update")


def merge_into(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    prepare: Transform,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Merge a stream into a declared, partitioned table, rewriting only the affected partitions.

    `prepare` converts a batch to table rows. `merge` takes the existing and the prepared rows and
    returns the rows to keep; it must be idempotent. Overwriting a Parquet partition is not atomic,
    so the merged rows are staged first, and a run that fails while publishing them is recovered
    from the staged copy.
    """
    checkpoint = warehouse.checkpoint_of(table)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        existing = warehouse.read(table)
        prefix = f"merged-{batch_id}-"

        def publish(folder: str) -> None:
            warehouse.overwrite(
                table, spark.read.schema(existing.schema).parquet(folder)
            )

        if success_markers := glob_paths(spark, checkpoint, f"{prefix}*/_SUCCESS"):
            publish(success_markers[0].removesuffix("/_SUCCESS"))
        elif batch_id == 0 and existing.isEmpty():
            warehouse.overwrite(table, prepare(batch))
        else:
            incoming = materialize(prepare(batch))
            with staging_folder(spark, f"{checkpoint}/{prefix}") as folder:
                merge(
                    _filter_affected_partitions(table, existing, incoming), incoming
                ).write.parquet(folder)
                publish(folder)

    for_each_bounded_batch(warehouse, table, rows, merge_batch)


def _filter_affected_partitions(
    table: Table, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    partition_key = F.concat_ws("/", *table.partition_by)
    affected_partitions = [
        partition
        for (partition,) in incoming.select(partition_key).distinct().collect()
    ]
    return existing.filter(partition_key.isin(affected_partitions))


def _run_stream_to_completion(
    rows: DataFrame,
    checkpoint: str,
    start: Callable[[DataStreamWriter], StreamingQuery],
) -> None:
    spark = rows.sparkSession
    writer = rows.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", checkpoint
    )
    settings = {
        **_STREAM_SETTINGS,
        _LISTING_PARALLELISM: str(get_shuffle_partitions(spark)),
    }
    with default_settings(spark, settings):
        query = start(writer)
        try:
            query.awaitTermination()
        finally:
            query.stop()
