"""Checks that validate each report against its own header, footer and run date.

Each check extracts numeric values rather than strings from the relevant rows. This keeps it to a
single hash aggregation by file with a fixed-size buffer, and lets several checks share a scan.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import extract_int, parse_count
from rollbook.functions.logic import all_of, first_matching_label, safe_divide
from rollbook.functions.periods import extract_date
from rollbook.layout import (
    GRAND_TOTAL_TEXT,
    GRID_COLUMNS,
    HEADER_TEXT,
    HEADINGS,
    PATH_COLUMN,
    ROW_COUNT_TEXT,
    TIME_RUN_TEXT,
)
from rollbook.operators.files import summarize_report_files
from rollbook.operators.layers import drop_reasons

LATE_AFTER_DAYS = 30

_RUN_DATE_PATTERN = (
    rf"^{TIME_RUN_TEXT} ([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}|[0-9]{{2}})(?: |\z)"
)
_FOOTER_ROW_COUNT_PATTERN = rf"^{ROW_COUNT_TEXT} ([0-9]+)"


def is_header() -> Column:
    """Return a case-insensitive predicate that matches header rows."""
    return F.lower("_c0") == HEADER_TEXT.lower()


def count_row_outcomes(sheet_rows: DataFrame) -> DataFrame:
    """Count the rows that bronze keeps and drops in each file, by drop reason.

    Review any 'no_title' rows: they are data rows dropped only because their title is empty.
    """
    reasons = {"blank": all_of(map(F.isnull, GRID_COLUMNS)), **drop_reasons()}
    outcome = F.coalesce(first_matching_label(reasons), F.lit("kept")).alias("outcome")
    return sheet_rows.groupBy(PATH_COLUMN, outcome).agg(F.count("*").alias("row_count"))


def check_headers(sheet_rows: DataFrame) -> DataFrame:
    """Compare each file's first header with the fixed column order that bronze expects."""
    return summarize_report_files(sheet_rows, *_header_aggregates()).select(
        PATH_COLUMN,
        _header_status().alias("status"),
        "header_row",
        "wrong_cells",
        F.get(F.lit(list(HEADINGS)), "first_wrong").alias("first_wrong"),
    )


def reconcile_footers(sheet_rows: DataFrame) -> DataFrame:
    """Reconcile each file's loaded row count and enrollments with its footer's control totals."""
    return summarize_report_files(sheet_rows, *_footer_aggregates()).select(
        PATH_COLUMN,
        F.col("silver_rows").alias("loaded_rows"),
        "stated_rows",
        F.col("total_enrollments").alias("loaded_total"),
        "stated_total",
        _footer_status().alias("status"),
    )


def arrival_delays(
    sheet_rows: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Return the days from each report's printed run date to its landing, flagging late files."""
    return summarize_report_files(sheet_rows, _run_date()).select(
        PATH_COLUMN,
        "landed_at",
        "run_date",
        _delay_days().alias("delay_days"),
        (_delay_days() > late_after_days).alias("is_late"),
    )


def delivery_scorecard(
    sheet_rows: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize failures per check, files passing all checks and incomplete row share by school."""
    failure_conditions = {
        "undated_files": F.isnull("year"),
        "late_files": _delay_days() > late_after_days,
        "header_failures": _header_status() != "ok",
        "footer_failures": _footer_status() != "ok",
    }
    files = summarize_report_files(
        sheet_rows, *_header_aggregates(), *_footer_aggregates(), _run_date()
    )
    return files.groupBy("folder").agg(
        F.count("*").alias("file_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        F.count_if(first_matching_label(failure_conditions).isNull()).alias(
            "sound_files"
        ),
        safe_divide(F.sum("flagged_rows"), F.sum("silver_rows")).alias("flagged_share"),
        F.max("landed_at").alias("last_landed_at"),
    )


def _header_aggregates() -> list[Column]:
    mismatches = [
        ~F.col(column).eqNullSafe(heading)
        for column, heading in zip(GRID_COLUMNS, HEADINGS)
    ]
    metrics = {
        "header_row": F.col("sheet_row"),
        "wrong_cells": sum(is_mismatch.cast("int") for is_mismatch in mismatches),
        "first_wrong": first_matching_label(dict(enumerate(mismatches))),
    }
    return [
        _first_or_last_match(F.min_by, is_header(), value).alias(name)
        for name, value in metrics.items()
    ]


def _header_status() -> Column:
    return (
        F.when(F.isnull("header_row"), "missing")
        .when(F.col("wrong_cells") == 0, "ok")
        .otherwise("changed")
    )


def _footer_aggregates() -> list[Column]:
    label = F.col("_c0")
    note = F.col("_c1")
    total = F.col(GRID_COLUMNS[-1])
    has_row_count = note.startswith(ROW_COUNT_TEXT) & note.rlike(
        _FOOTER_ROW_COUNT_PATTERN
    )
    control_totals = {
        "stated_rows": _first_or_last_match(
            F.max_by, has_row_count, extract_int(note, _FOOTER_ROW_COUNT_PATTERN)
        ),
        "stated_total": _first_or_last_match(
            F.max_by, label.startswith(GRAND_TOTAL_TEXT), parse_count(total)
        ),
    }
    return [value.cast("bigint").alias(name) for name, value in control_totals.items()]


def _footer_status() -> Column:
    row_counts_match = F.col("silver_rows") == F.col("stated_rows")
    totals_match = F.col("total_enrollments") == F.col("stated_total")
    return (
        F.when(F.isnull("stated_rows") | F.isnull("stated_total"), "no_footer")
        .when(row_counts_match & totals_match, "ok")
        .otherwise("mismatch")
    )


def _run_date() -> Column:
    label = F.col("_c0")
    is_run_date_row = label.startswith(f"{TIME_RUN_TEXT} ")
    return _first_or_last_match(
        F.min_by, is_run_date_row, extract_date(label, _RUN_DATE_PATTERN)
    ).alias("run_date")


def _delay_days() -> Column:
    return F.datediff(F.col("landed_at").cast("date"), "run_date")


def _first_or_last_match(
    agg_func: Callable[[Column, Column], Column], condition: Column, value: Column
) -> Column:
    """Return `value` from a file's first (`min_by`) or last (`max_by`) row matching `condition`."""
    return agg_func(F.when(condition, value), F.when(condition, F.col("sheet_row")))
