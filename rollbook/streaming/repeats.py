"""Remove duplicate bronze rows caused by retried extractions and sections listed twice.

A duplicate can arrive arbitrarily late, so `dropDuplicates` would need unbounded streaming state.
Since duplicates occur only within a file, a manifest records which batches contain rows from each
file, and a new micro-batch is compared against only those partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import all_of
from rollbook.layout import CELL_COLUMNS, PATH_COLUMN
from rollbook.operators.joins import lookup_join
from rollbook.sources.folders import materialize
from rollbook.sources.warehouse import BATCH_ID, Table, Warehouse
from rollbook.streaming.sinks import for_each_bounded_batch

DISTINCT_BRONZE = Table(
    "bronze_enrollment_distinct",
    "The first occurrence of each bronze row within its file",
    quality="bronze",
    partition_by=(BATCH_ID,),
)
FILE_MANIFEST = Table(
    "bronze_enrollment_distinct_files",
    "The files that have rows in each batch of bronze_enrollment_distinct",
    partition_by=(BATCH_ID,),
)

_DEDUP_KEY = (PATH_COLUMN, *CELL_COLUMNS)


def append_distinct_rows(warehouse: Warehouse, bronze_df: DataFrame) -> None:
    """Append rows from a bronze stream, deduplicated by source file and cell values."""
    stream_df = bronze_df.select(*_DEDUP_KEY)
    warehouse.declare(DISTINCT_BRONZE, stream_df.schema)
    warehouse.declare(FILE_MANIFEST, stream_df.select(PATH_COLUMN).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        if batch_id > 0:
            existing_df = _read_existing_file_rows(warehouse, batch_df, batch_id)
            join_condition = all_of(
                new_df[column].eqNullSafe(existing_df[column]) for column in _DEDUP_KEY
            )
            new_df = new_df.join(existing_df, join_condition, "anti")
        warehouse.append_batch(DISTINCT_BRONZE, new_df, batch_id)
        written_df = warehouse.read_batch(DISTINCT_BRONZE, batch_id)
        warehouse.append_batch(
            FILE_MANIFEST, written_df.select(PATH_COLUMN).distinct(), batch_id
        )

    for_each_bounded_batch(warehouse, DISTINCT_BRONZE, stream_df, write_batch)


def read_distinct_bronze(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(DISTINCT_BRONZE).select(*_DEDUP_KEY)


def _read_existing_file_rows(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Materialize the rows earlier batches wrote for this batch's files. Most files have none."""
    manifest_df = warehouse.read(FILE_MANIFEST).filter(F.col(BATCH_ID) < batch_id)
    entries_df = materialize(
        manifest_df.join(batch_df.select(PATH_COLUMN).distinct(), PATH_COLUMN, "semi")
    )
    prior_batch_ids = [
        prior_id for (prior_id,) in entries_df.select(BATCH_ID).distinct().collect()
    ]
    existing_df = warehouse.read(DISTINCT_BRONZE).filter(
        F.col(BATCH_ID).isin(prior_batch_ids)
    )
    return materialize(
        lookup_join(existing_df, entries_df, [PATH_COLUMN, BATCH_ID], "semi")
    )
