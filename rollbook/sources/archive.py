"""The workbook archive, which stores the bytes of every landed file, one row per version.

Restoring versions to a landing folder lets the job backfill from the archive exactly as it
would have loaded the files when they arrived.
"""

import posixpath
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.layout import PATH_COLUMN
from rollbook.operators.joins import lookup_join
from rollbook.session import get_shuffle_partitions
from rollbook.sources.folders import (
    to_arrow_uri,
    escape_glob,
    make_folder,
    glob_paths,
    materialize,
)
from rollbook.sources.workbooks import decode_workbooks, stream_workbook_files

# A restored file is named by its hex-encoded archive path, split into segments that fit file system
# name limits. This prevents path traversal, name collisions and files being treated as hidden.
_SEGMENT_PATTERN = "(.{200})"
_RESTORED_NAME = "restored/%02x/%s-workbook"
_RESTORED_PATTERN = "/restored/[0-9a-f]{2}/([0-9A-F/]*)-workbook$"
# Files are hashed into this many folders, as file systems allow about a million files per folder.
_NUM_FOLDERS = 64
# Manifest of restored versions. The leading underscore hides it from the file stream.
_MANIFEST_DIR = "_restored"
# File index read by the stream. Unlike the manifest, it lists an overwritten path only once.
_INDEX_DIR = "_index"
_VERSION_KEY = (PATH_COLUMN, "landed_at")
_VERSION_SCHEMA = f"{PATH_COLUMN} string, landed_at timestamp_ntz"


def deduplicate_versions(archive: DataFrame) -> DataFrame:
    """Deduplicate versions by path and landing time, then repartition them for decoding.

    Spark would otherwise size partitions by their small compressed size and leave most cores idle.
    """
    num_partitions = get_shuffle_partitions(archive.sparkSession)
    return archive.dropDuplicates([PATH_COLUMN, "landed_at"]).repartition(
        num_partitions, "landed_at", PATH_COLUMN
    )


def get_first_versions(archive: DataFrame) -> DataFrame:
    """Return the earliest landing time for each path."""
    return archive.groupBy(PATH_COLUMN).agg(F.min("landed_at").alias("landed_at"))


def get_latest_overwrites(archive: DataFrame) -> DataFrame:
    """Return the latest landing time for each overwritten path."""
    landing_times = archive.groupBy(PATH_COLUMN).agg(
        F.max("landed_at").alias("landed_at"),
        F.min("landed_at").alias("first_landed_at"),
    )
    return landing_times.filter("landed_at > first_landed_at").select(*_VERSION_KEY)


def restore_files(archive: DataFrame, versions: DataFrame, landing: str) -> None:
    """Write the given archive `versions`, one per path, to a landing folder from the executors.

    Previously restored versions are skipped before any bytes are read. Each file is written to a
    hidden temporary path and then renamed, so a failed or duplicate task attempt cannot leave a
    partial workbook, which the job would permanently skip as unreadable.
    """
    spark = archive.sparkSession
    folder_uri = to_arrow_uri(make_folder(spark, landing))
    if glob_paths(spark, landing, _MANIFEST_DIR) and not glob_paths(
        spark, landing, _INDEX_DIR
    ):
        raise ValueError(
            f"{landing} has no index, so its files would be read again; start anew"
        )
    make_folder(spark, f"{landing}/{_INDEX_DIR}")
    manifest_path = make_folder(spark, f"{landing}/{_MANIFEST_DIR}")
    restored_versions = spark.read.schema(_VERSION_SCHEMA).parquet(
        escape_glob(manifest_path)
    )
    pending_versions = materialize(
        versions.join(restored_versions, list(_VERSION_KEY), "anti")
    )
    if pending_versions.isEmpty():
        return

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = FileSystem.from_uri(folder_uri)
        temp_path = f"{folder}/.restoring-{uuid4().hex}"
        created_folders = set()
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["file_bytes"]):
                with fs.open_output_stream(temp_path) as output:
                    output.write(content.as_py())
                if (
                    parent := posixpath.dirname(f"{folder}/{name}")
                ) not in created_folders:
                    fs.create_dir(parent)
                    created_folders.add(parent)
                fs.move(temp_path, f"{folder}/{name}")
            yield batch.select(_VERSION_KEY)

    hex_path = F.regexp_replace(F.hex(PATH_COLUMN), _SEGMENT_PATTERN, "$1/")
    target_path = F.format_string(
        _RESTORED_NAME, F.pmod(F.xxhash64(PATH_COLUMN), F.lit(_NUM_FOLDERS)), hex_path
    )
    files = lookup_join(archive, pending_versions, _VERSION_KEY, "semi").dropDuplicates(
        list(_VERSION_KEY)
    )
    files_to_write = files.select(
        *_VERSION_KEY, target_path.alias("name"), "file_bytes"
    )
    files_to_write.mapInArrow(write_files, _VERSION_SCHEMA).write.mode(
        "append"
    ).parquet(manifest_path)


def stream_restored_rows(spark: SparkSession, landing: str) -> DataFrame:
    """Stream the sheet rows of newly restored files with their original archive paths."""
    hex_path = F.translate(F.regexp_extract(PATH_COLUMN, _RESTORED_PATTERN, 1), "/", "")
    files = stream_workbook_files(spark, landing, index=f"{landing}/{_INDEX_DIR}")
    return decode_workbooks(
        files.withColumn(PATH_COLUMN, F.unhex(hex_path).cast("string"))
    )
