"""File-level quality checks for unreadable files, duplicates and files excluded from gold."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import any_null
from rollbook.functions.periods import REPORTING_YEARS, YearWindow
from rollbook.layout import CELL_COLUMNS, COURSE_KEY, GRID_COLUMNS, PATH_COLUMN
from rollbook.operators.files import LANDING_ORDER
from rollbook.operators.joins import lookup_join
from rollbook.operators.layers import (
    cast_and_fill_cells,
    is_data_row,
    to_silver,
    with_file_metadata,
)
from rollbook.operators.ordering import with_exclusive_prefix_sum
from rollbook.plans.gold import DEFAULT_GOLD, Gold, filter_to_top_courses
from rollbook.session import bounded_tasks
from rollbook.sources.archive import deduplicate_versions
from rollbook.sources.folders import materialize
from rollbook.sources.warehouse import Table, Warehouse
from rollbook.sources.workbooks import inspect_workbooks

WORKBOOK_QUARANTINE = Table(
    "workbook_quarantine",
    "Landed files that are empty or are no workbook, with their bytes",
)


def validate_workbooks(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Inspect each workbook version once, quarantine invalid ones and return every status."""
    is_invalid = F.col("status") != "ok"
    inspected = materialize(
        inspect_workbooks(deduplicate_versions(archive)).withColumn(
            "file_bytes", F.when(is_invalid, F.col("file_bytes"))
        )
    )
    warehouse.replace(
        WORKBOOK_QUARANTINE,
        inspected.filter(is_invalid).select(
            PATH_COLUMN, "landed_at", "status", "file_size", "file_bytes"
        ),
    )
    result_columns = ("status", "sheet_count", "last_row", "last_column")
    versions = inspected.select(PATH_COLUMN, "landed_at", *result_columns)
    return with_exclusive_prefix_sum(
        versions, [PATH_COLUMN], ["landed_at"], F.lit(1), "earlier"
    ).select(
        PATH_COLUMN,
        "landed_at",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        *result_columns
    )


def find_duplicate_files(sheet_rows: DataFrame) -> DataFrame:
    """Return files whose set of data rows duplicates an earlier file, with the original's path.

    Each row is hashed to a 128-bit digest before the shuffle. A file's fingerprint is the XOR and
    the count of its distinct digests, so no task has to hold a file's rows in memory.
    """
    fingerprint_columns = ["high_bits", "low_bits", "distinct_rows"]
    fingerprints = (
        sheet_rows.groupBy(
            PATH_COLUMN, _row_digest(0).alias("high"), _row_digest(1).alias("low")
        )
        .agg(F.max("landed_at").alias("landed_at"))
        .groupBy(PATH_COLUMN)
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.bit_xor("high").alias("high_bits"),
            F.bit_xor("low").alias("low_bits"),
            F.count("low").alias("distinct_rows"),
        )
        .filter(F.col("distinct_rows") > 0)
    )
    with bounded_tasks(sheet_rows):
        fingerprints = materialize(fingerprints)
    groups = fingerprints.groupBy(*fingerprint_columns).agg(
        F.min_by(PATH_COLUMN, F.struct(*LANDING_ORDER)).alias("original_path"),
        F.count("*").alias("group_files"),
    )
    return (
        lookup_join(
            fingerprints, groups.filter(F.col("group_files") > 1), fingerprint_columns
        )
        .filter(F.col(PATH_COLUMN) != F.col("original_path"))
        .select(PATH_COLUMN, "original_path", "group_files", "distinct_rows")
    )


def gold_coverage(files: DataFrame, window: YearWindow = REPORTING_YEARS) -> DataFrame:
    """Summarize how much of each school's data is in gold, undated or outside the year window."""
    coverage = (
        F.when(F.isnull("year"), "undated")
        .when(F.col("year") < window.first, "before")
        .when(F.col("year") > window.last, "after")
        .otherwise("counted")
    )
    school_row_count = F.sum("row_count").over(Window.partitionBy("folder"))
    return (
        files.filter(F.col("silver_rows") > 0)
        .groupBy("folder", coverage.alias("coverage"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum("silver_rows").alias("row_count"),
            F.sum("flagged_rows").alias("flagged_rows"),
            F.sum("total_enrollments").alias("total_enrollments"),
        )
        .withColumn("row_share", F.col("row_count") / school_row_count)
    )


def top_course_sources(bronze: DataFrame, gold: Gold = DEFAULT_GOLD) -> DataFrame:
    """Return each source file's contribution to the totals of the top courses."""
    measures = {
        "row_count": F.count("*"),
        "flagged_rows": F.count_if("lacks_cell"),
        "total_enrollments": F.sum("Total"),
    }
    typed_rows = cast_and_fill_cells(
        bronze.withColumn("lacks_cell", any_null(CELL_COLUMNS))
    )
    file_totals = (
        filter_to_top_courses(typed_rows, gold.top_courses(to_silver(bronze)))
        .groupBy(*COURSE_KEY, PATH_COLUMN)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    totals_in_window = with_file_metadata(file_totals).filter(gold.window.covers())
    return totals_in_window.select(*COURSE_KEY, PATH_COLUMN, "year", "term", *measures)


def _row_digest(seed: int) -> Column:
    """Hash the cells of a data row; return null for title, header and footer rows."""
    # xxhash64 skips nulls, so include a null indicator for each cell.
    digest = F.xxhash64(F.lit(seed), *GRID_COLUMNS, *map(F.isnull, GRID_COLUMNS))
    return F.when(is_data_row(), digest)
