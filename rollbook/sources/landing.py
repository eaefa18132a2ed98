"""Distributed listing and reading of all files in a landing folder.

Spark's streaming file source skips empty files, names that start with an underscore or a dot, and
new versions of paths it has already read. This listing includes all of them.
"""

import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.layout import PATH_COLUMN
from rollbook.session import get_shuffle_partitions
from rollbook.sources.folders import (
    to_arrow_uri,
    resolve_existing_path,
    make_folder,
    materialize,
    temporary_scratch,
)
from rollbook.sources.tables import InputTable

_LISTING_SCHEMA = (
    f"{PATH_COLUMN} string, name string, is_file boolean, millis long, file_size long"
)
# Characters that Spark URL-encodes in file paths, and relative paths that it treats as hidden.
_URL_ESCAPE_PATTERN = r'[\x00-\x20"#%<>?\[\\\]^`{|}\x7f-\xa0\s]'
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_(/|$)"

_INDEX_TABLE = InputTable(
    "landed_files",
    f"{PATH_COLUMN} string, name string, landed_at timestamp_ntz, file_size bigint",
)
# Each index entry is only a few dozen bytes but represents an entire file.
_INDEX_BYTES_PER_BATCH = 16 * 2**20


def list_landing(spark: SparkSession, landing: str) -> DataFrame:
    """List all files under `landing` with URL-encoded path, relative `name`, landing time and size.

    The traversal is breadth-first, listing the folders at each level in parallel.
    """
    root = resolve_existing_path(spark, landing)
    uri = to_arrow_uri(root)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for folder in (
            folder for batch in batches for folder in batch["name"].to_pylist()
        ):
            entries = []
            for entry in fs.get_file_info(
                FileSelector(f"{base_path}/{folder}".rstrip("/"))
            ):
                name = f"{folder}/{entry.base_name}".lstrip("/")
                path = re.sub(
                    _URL_ESCAPE_PATTERN, lambda match: quote(match[0]), f"{root}/{name}"
                )
                mtime_ms = (entry.mtime_ns or 0) // 10**6
                entries.append((path, name, entry.is_file, mtime_ms, entry.size or 0))
            if entries:
                column_names = [PATH_COLUMN, "name", "is_file", "millis", "file_size"]
                yield pa.record_batch(list(zip(*entries)), column_names)

    folders = spark.range(0, 1, 1, 1).select(F.lit("").alias("name"))
    listings = []
    while True:
        listings.append(materialize(folders.mapInArrow(list_folders, _LISTING_SCHEMA)))
        folders = listings[-1].filter("NOT is_file").select("name")
        if folders.isEmpty():
            break
        folders = folders.repartition(get_shuffle_partitions(spark), "name")
    landed_at = F.timestamp_millis("millis").cast("timestamp_ntz").alias("landed_at")
    files = reduce(DataFrame.union, listings).filter("is_file")
    return files.select(PATH_COLUMN, "name", landed_at, "file_size")


def skipped_files(spark: SparkSession, landing: str) -> DataFrame:
    """Return the files that a stream over `landing` skips, with the `reason`."""
    files = list_landing(spark, landing).withColumn("reason", _skip_reason())
    return files.filter(F.isnotnull("reason")).drop("name")


def stream_indexed_files(
    spark: SparkSession, landing: str, index_dir: str
) -> DataFrame:
    """Stream each non-skipped file landed so far once, with its landing time, size and bytes.

    New files are appended to an index table in `index_dir`, which is the streaming source. The
    driver only lists and tracks that table's few part files, however many files have landed.
    """
    table_path = make_folder(spark, _INDEX_TABLE.path(index_dir))
    with temporary_scratch(spark):
        files = list_landing(spark, landing).filter(F.isnull(_skip_reason()))
        new_files = files.join(_INDEX_TABLE.read(spark, index_dir), "name", "anti")
        new_files.write.mode("append").parquet(table_path)
    index_stream = _INDEX_TABLE.stream(spark, index_dir, _INDEX_BYTES_PER_BATCH)
    return with_file_bytes(index_stream, landing).drop("name")


def with_file_bytes(listing: DataFrame, landing: str) -> DataFrame:
    """Add each file's content as `file_bytes`, treating files deleted since listing as empty."""
    uri = to_arrow_uri(resolve_existing_path(listing.sparkSession, landing))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for index, name in enumerate(batch["name"].to_pylist()):
                try:
                    with fs.open_input_file(f"{base_path}/{name}") as source:
                        content = source.read()
                except FileNotFoundError:
                    content = b""
                yield batch.take([index]).append_column(
                    "file_bytes", pa.array([content])
                )

    repartitioned = listing.repartition(
        get_shuffle_partitions(listing.sparkSession), PATH_COLUMN
    )
    loaded_files = repartitioned.mapInArrow(
        read_files, f"{listing.schema.toDDL()}, file_bytes binary"
    )
    return loaded_files.withColumn("file_size", F.length("file_bytes").cast("bigint"))


def _skip_reason() -> Column:
    is_hidden = F.col("name").rlike(_HIDDEN_PATH_PATTERN)
    return F.when(is_hidden, "hidden_name").when(F.col("file_size") == 0, "empty")
