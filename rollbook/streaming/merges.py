"""Streaming upserts in which newer reports replace older ones, regardless of arrival order.

Both tables are partitioned by year, term and a hash bucket of the school's folder. A micro-batch
rewrites only the affected partitions, so a late-arriving report rewrites a small part of one term.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.periods import has_period
from rollbook.layout import (
    CELL_COLUMNS,
    COUNT_COLUMNS,
    NO_YEAR,
    PATH_COLUMN,
    ROW_KEY,
    SECTION_KEY,
    SERIES_KEY,
)
from rollbook.operators.joins import lookup_join
from rollbook.operators.layers import is_data_row, name_cells, with_file_metadata
from rollbook.operators.ordering import top_per_group
from rollbook.sources.archive import deduplicate_versions
from rollbook.sources.folders import materialize
from rollbook.sources.warehouse import Table, Warehouse
from rollbook.sources.workbooks import decode_workbooks
from rollbook.streaming.sinks import merge_into

_PARTITION_COLUMNS = ("year", "term", "bucket")
# Part of the storage layout: existing tables must be rebuilt if this changes.
_NUM_BUCKETS = 32

CURRENT_SECTIONS = Table(
    "current_sections",
    "The latest known figures of every section of every school and term",
    quality="silver",
    partition_by=_PARTITION_COLUMNS,
)
LATEST_BRONZE = Table(
    "bronze_enrollment_latest",
    "Data rows of the latest readable version of each workbook, and one row without a sheet_row "
    "that records the version",
    quality="bronze",
    partition_by=_PARTITION_COLUMNS,
)

_UPSERT_KEY = (*SERIES_KEY, *SECTION_KEY)
_VALUE_COLUMNS = ("Instructor_Full_Name", *COUNT_COLUMNS)
_RECENCY_COLUMNS = ("landed_at", *ROW_KEY)
_VERSION_KEY = (PATH_COLUMN, "landed_at")
_VERSIONED_BRONZE_COLUMNS = (*ROW_KEY, "landed_at", *CELL_COLUMNS)


def upsert_sections(warehouse: Warehouse, silver_df: DataFrame) -> None:
    """Upsert the latest record for each section. Sections missing from a later report are kept."""

    def deduplicate(sections_df: DataFrame) -> DataFrame:
        recency_order = [F.desc(column) for column in _RECENCY_COLUMNS]
        return top_per_group(sections_df, _UPSERT_KEY, recency_order, 1).drop(
            "position"
        )

    def merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return deduplicate(incoming_df.unionByName(existing_df))

    sections_df = silver_df.filter(has_period()).select(
        *_UPSERT_KEY, *_RECENCY_COLUMNS, *_VALUE_COLUMNS, _bucket()
    )
    warehouse.declare(CURRENT_SECTIONS, sections_df.schema)
    merge_into(warehouse, CURRENT_SECTIONS, sections_df, deduplicate, merge)


def current_sections(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(CURRENT_SECTIONS).select(
        *_UPSERT_KEY, *_VALUE_COLUMNS, PATH_COLUMN, "landed_at"
    )


def replace_workbooks(warehouse: Warehouse, versions_df: DataFrame) -> None:
    """Replace all rows for each workbook path with those of its latest readable version.

    Each version also writes a marker row. Without it, a correction with no data rows would not
    be recorded, and a late-arriving older version would be treated as the latest.
    """

    def decode(batch_df: DataFrame) -> DataFrame:
        files_df = with_file_metadata(deduplicate_versions(batch_df)).fillna(
            {"year": NO_YEAR}
        )
        bucketed_df = files_df.select(
            *_VERSION_KEY, "year", "term", _bucket(), "file_bytes"
        )
        decoded_df = decode_workbooks(bucketed_df, markers=True)
        data_and_markers_df = decoded_df.filter(is_data_row() | F.isnull("sheet_row"))
        return name_cells(data_and_markers_df).select(
            *_VERSIONED_BRONZE_COLUMNS, *_PARTITION_COLUMNS
        )

    def prepare_batch(batch_df: DataFrame) -> DataFrame:
        return _filter_latest_versions(materialize(decode(batch_df)), _VERSION_KEY)

    def merge(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        # A re-ingested version replaces its existing rows instead of duplicating them.
        combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            incoming_df.withColumn("is_new", F.lit(True))
        )
        return _filter_latest_versions(combined_df, (*_VERSION_KEY, "is_new")).drop(
            "is_new"
        )

    warehouse.declare(LATEST_BRONZE, decode(versions_df).schema)
    merge_into(warehouse, LATEST_BRONZE, versions_df, prepare_batch, merge)


def read_latest_bronze(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(LATEST_BRONZE)
        .filter(F.isnotnull("sheet_row"))
        .select(*_VERSIONED_BRONZE_COLUMNS)
    )


def _bucket() -> Column:
    return F.pmod(F.hash("folder"), F.lit(_NUM_BUCKETS)).alias("bucket")


def _filter_latest_versions(df: DataFrame, version_key: tuple[str, ...]) -> DataFrame:
    """Keep the rows with the maximum `version_key` per path, computed from marker rows only."""
    markers_df = df.filter(F.isnull("sheet_row"))
    latest_df = (
        markers_df.groupBy(PATH_COLUMN)
        .agg(F.max(F.struct(*version_key)).alias("newest"))
        .select("newest.*")
    )
    return lookup_join(df, latest_df, version_key, "semi").select(*df.columns)
