"""Load workbook files from a landing directory into DataFrames and decode them into sheet rows.

Zip archives are not splittable, so Spark parallelizes the work by file.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.layout import GRID_COLUMNS, PATH_COLUMN
from rollbook.sources import xlsx
from rollbook.sources.folders import resolve_existing_path, escape_glob
from rollbook.sources.landing import stream_indexed_files
from rollbook.sources.tables import GRID_SCHEMA, create_file_stream_reader

# Serialize the decoder with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILES_PER_TRIGGER = 500_000
_ROWS_PER_BATCH = 10_000
_SHAPE_COLUMNS = ("sheet_count", "last_row", "last_column")


def stream_workbook_files(
    spark: SparkSession, landing: str, index: str | None = None
) -> DataFrame:
    """Stream each new file under `landing` once, with its URL-encoded path, mtime, size and bytes.

    Empty and hidden files are skipped; `landing.skipped_files` lists them.

    Spark packs the largest files into one task and only a few small ones into the others. Shuffling
    the bytes is far cheaper than decoding them, reduces this skew and produces fewer output files.

    Spark's file source collects every file status on the driver. If an `index` directory is given,
    the executors list the files instead, taking a snapshot at the time of this call.
    """
    if index:
        return stream_indexed_files(spark, landing, index)
    files_df = (
        create_file_stream_reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=_FILES_PER_TRIGGER)
        .load(escape_glob(resolve_existing_path(spark, landing)))
    )
    return files_df.select(
        F.col("_metadata.file_path").alias(PATH_COLUMN),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.col("length").alias("file_size"),
        F.col("content").alias("file_bytes"),
    ).repartition(PATH_COLUMN)


def stream_workbook_rows(spark: SparkSession, landing: str) -> DataFrame:
    """Stream the sheet rows of each new workbook under `landing`."""
    return decode_workbooks(stream_workbook_files(spark, landing))


def decode_workbooks(files_df: DataFrame, markers: bool = False) -> DataFrame:
    """Decode each file's first sheet into `sheet_row` and cells A to N, dropping size and bytes.

    Unreadable files produce no rows. With `markers`, every readable file also emits a marker row
    with a null `sheet_row`, which distinguishes a blank workbook from an unreadable one.
    """
    passthrough_schema = files_df.drop("file_size", "file_bytes").schema
    width = len(GRID_COLUMNS)
    marker_rows = [(None, [None] * width)] if markers else []

    def build_record_batch(
        input_batch: pa.RecordBatch, rows: list[tuple]
    ) -> pa.RecordBatch:
        file_indexes, row_numbers, *cell_columns = zip(*rows)
        return pa.record_batch(
            [
                *input_batch.select(passthrough_schema.names)
                .take(list(file_indexes))
                .columns,
                pa.array(row_numbers, pa.int32()),
                *(pa.array(column, pa.string()) for column in cell_columns),
            ],
            names=[*passthrough_schema.names, "sheet_row", *GRID_COLUMNS],
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_buffer = []
            for file_index, content in enumerate(batch.column("file_bytes")):
                sheet = xlsx.read_first_sheet(content.as_py(), width)
                for row_number, cells in (
                    [*marker_rows, *sheet.rows.items()] if sheet else ()
                ):
                    row_buffer.append((file_index, row_number, *cells))
                    if len(row_buffer) == _ROWS_PER_BATCH:
                        yield build_record_batch(batch, row_buffer)
                        row_buffer = []
            if row_buffer:
                yield build_record_batch(batch, row_buffer)

    return files_df.mapInArrow(
        decode, f"{passthrough_schema.toDDL()}, sheet_row int, {GRID_SCHEMA}"
    )


def inspect_workbooks(files_df: DataFrame) -> DataFrame:
    """Add `status` ('ok', 'empty' or 'unreadable') and, for readable files, their dimensions."""

    @F.pandas_udf(", ".join(f"{name} int" for name in _SHAPE_COLUMNS))
    def read_shapes(contents: pd.Series) -> pd.DataFrame:
        sheets = (xlsx.read_first_sheet(content, width=0) for content in contents)
        shapes = [
            [getattr(sheet, name, None) for name in _SHAPE_COLUMNS] for sheet in sheets
        ]
        return pd.DataFrame(shapes, columns=_SHAPE_COLUMNS, dtype="Int32")

    status = (
        F.when(F.length("file_bytes") == 0, "empty")
        .when(F.isnull("shape.sheet_count"), "unreadable")
        .otherwise("ok")
    )
    inspected_df = files_df.withColumn("shape", read_shapes("file_bytes"))
    return inspected_df.select(*files_df.columns, status.alias("status"), "shape.*")
