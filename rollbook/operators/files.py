"""File-level report summaries and snapshot selection per school and term."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import parse_count
from rollbook.functions.logic import any_null
from rollbook.functions.periods import YearWindow, has_period
from rollbook.layout import GRID_COLUMNS, PATH_COLUMN, ROW_KEY, SERIES_KEY
from rollbook.operators.joins import lookup_join
from rollbook.operators.layers import (
    cast_and_fill_cells,
    is_data_row,
    to_bronze,
    with_file_metadata,
)

LANDING_ORDER = ("landed_at", PATH_COLUMN)


def silver_total() -> Column:
    """Return a sheet row's Total as it appears in silver, or null for a non-data row."""
    return F.when(is_data_row(), F.zeroifnull(parse_count(F.col(GRID_COLUMNS[-1]))))


def summarize_report_files(sheet_rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per file with its metadata, landing time and contribution to silver.

    Paths are parsed once per file, and aggregates that the caller does not use are not computed.
    """
    files = sheet_rows.groupBy(PATH_COLUMN).agg(
        F.max("landed_at").alias("landed_at"),
        F.count("*").alias("raw_rows"),
        F.count_if(is_data_row()).alias("silver_rows"),
        F.count_if(is_data_row() & any_null(GRID_COLUMNS)).alias("flagged_rows"),
        F.coalesce(F.sum(silver_total()), F.lit(0)).alias("total_enrollments"),
        *extra_aggs,
    )
    # All rows of an undated file are flagged.
    flagged = F.when(F.isnull("year"), F.col("silver_rows")).otherwise(
        F.col("flagged_rows")
    )
    return with_file_metadata(files).withColumn("flagged_rows", flagged)


def get_snapshots(sheet_rows: DataFrame) -> DataFrame:
    """Return the report files that have data rows and a known year and term."""
    return summarize_report_files(sheet_rows).filter(
        (F.col("silver_rows") > 0) & has_period()
    )


def get_latest_snapshots(sheet_rows: DataFrame, window: YearWindow) -> DataFrame:
    """Return the folder, year, term and path of the latest report per school and term."""
    return (
        get_snapshots(sheet_rows)
        .filter(window.covers())
        .groupBy(*SERIES_KEY)
        .agg(F.max_by(PATH_COLUMN, F.struct(*LANDING_ORDER)).alias(PATH_COLUMN))
    )


def get_latest_snapshot_rows(
    sheet_rows: DataFrame, columns: Sequence[str], window: YearWindow
) -> DataFrame:
    """Return folder, year, term and silver `columns` from the latest report per school and term.

    Gold sums every snapshot and retried extraction; this result counts each section only once.
    """
    bronze = with_file_metadata(to_bronze(sheet_rows)).filter(
        window.covers() & has_period()
    )
    typed_rows = cast_and_fill_cells(bronze).select(*ROW_KEY, *columns)
    latest_rows = lookup_join(
        typed_rows, get_latest_snapshots(sheet_rows, window), [PATH_COLUMN]
    )
    return latest_rows.distinct().select(*SERIES_KEY, *columns)
