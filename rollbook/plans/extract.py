"""Ingest landed workbooks into a data folder's workbook archive and sheet rows tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.layout import PATH_COLUMN
from rollbook.sources.folders import make_folder, temporary_scratch
from rollbook.sources.landing import list_landing, with_file_bytes
from rollbook.sources.tables import SHEET_ROWS, WORKBOOK_ARCHIVE, InputTable
from rollbook.sources.workbooks import decode_workbooks
from rollbook.streaming.sinks import append_to_folder

_LANDED_VERSIONS = InputTable(
    "landed_versions",
    f"{PATH_COLUMN} string, name string, landed_at timestamp_ntz, file_size bigint, is_first boolean",
)
_ARCHIVE = InputTable(
    WORKBOOK_ARCHIVE.name, f"{WORKBOOK_ARCHIVE.schema}, is_first boolean"
)
# Each version record is only a few dozen bytes but represents an entire file.
_VERSION_BYTES_PER_BATCH = 16 * 2**20


def extract_workbooks(spark: SparkSession, landing_dir: str, data_dir: str) -> None:
    """Archive every new file version, regardless of name or content, and append the sheet rows of
    each path's first version, including footers.

    Decoding is by far the most expensive step, so each workbook is decoded only once. Each step
    streams from the previous one's output, so an interrupted run causes no data loss or duplicates.
    """

    def append(table: InputTable, df: DataFrame) -> None:
        projected = df.select(*StructType.fromDDL(table.schema).names)
        append_to_folder(
            projected, table.path(data_dir), f"{data_dir}/checkpoints/{table.name}"
        )

    _record_new_versions(spark, landing_dir, data_dir)
    file_versions = _LANDED_VERSIONS.stream(spark, data_dir, _VERSION_BYTES_PER_BATCH)
    append(_ARCHIVE, with_file_bytes(file_versions, landing_dir))
    append(
        SHEET_ROWS,
        decode_workbooks(_ARCHIVE.stream(spark, data_dir).filter("is_first")),
    )


def _record_new_versions(spark: SparkSession, landing_dir: str, data_dir: str) -> None:
    versions_dir = make_folder(spark, _LANDED_VERSIONS.path(data_dir))
    seen = _LANDED_VERSIONS.read(spark, data_dir)
    known_paths = seen.select(PATH_COLUMN, F.lit(False).alias("is_first")).distinct()
    with temporary_scratch(spark):
        unseen = list_landing(spark, landing_dir).join(
            seen, [PATH_COLUMN, "landed_at"], "anti"
        )
        new_versions = unseen.join(known_paths, PATH_COLUMN, "left").fillna(
            {"is_first": True}
        )
        new_versions.write.mode("append").parquet(versions_dir)
