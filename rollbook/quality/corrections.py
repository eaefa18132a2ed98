"""Data corrections that gold does not apply, and the impact they would have on its yearly totals."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import parse_count
from rollbook.functions.logic import all_of
from rollbook.functions.periods import REPORTING_YEARS, YearWindow, has_period
from rollbook.layout import (
    CELL_COLUMNS,
    GRID_COLUMNS,
    HEADINGS,
    PATH_COLUMN,
    ROW_KEY,
    SECTION_KEY,
    SERIES_KEY,
    TEXT_COLUMNS,
)
from rollbook.operators.expectations import VALID_COUNT_RANGE
from rollbook.operators.files import LANDING_ORDER, summarize_report_files
from rollbook.operators.joins import lookup_join
from rollbook.operators.layers import to_bronze, with_file_metadata
from rollbook.quality.deliveries import find_duplicate_files
from rollbook.quality.lookups import resolve_stamped_terms
from rollbook.quality.sheets import is_header
from rollbook.sources.folders import materialize


def moved_columns(sheet_rows: DataFrame) -> DataFrame:
    """Return the column positions of files whose first header differs from the expected order.

    `places` holds the zero-based position of each bronze column in the file, or null if it is
    missing. A column with a blank or unrecognized header is assumed to be in its expected position.
    """
    expected = [header.lower() for header in HEADINGS]
    headers = F.array(*(F.lower(F.trim(name)) for name in GRID_COLUMNS))

    def find_position(expected_index: int, header: str) -> Column:
        actual_index = F.nullifzero(F.array_position("headings", header)) - 1
        has_known_header = F.coalesce(
            F.get("headings", expected_index), F.lit("")
        ).isin(expected)
        return F.coalesce(actual_index, F.when(~has_known_header, expected_index)).cast(
            "int"
        )

    return (
        sheet_rows.filter(is_header())
        .groupBy(PATH_COLUMN)
        .agg(F.min_by(headers, "sheet_row").alias("headings"))
        .select(
            PATH_COLUMN,
            F.array(*map(find_position, range(len(expected)), expected)).alias(
                "places"
            ),
        )
        .filter(F.col("places") != F.lit(list(range(len(expected)))))
    )


def realign_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the deduplicated data rows of files with moved columns, realigned by header."""
    misaligned = lookup_join(
        to_bronze(sheet_rows), moved_columns(sheet_rows), [PATH_COLUMN]
    )
    return _realign(misaligned).select(*ROW_KEY, *CELL_COLUMNS).distinct()


def correction_bridge(
    sheet_rows: DataFrame,
    calendar: DataFrame,
    window: YearWindow = REPORTING_YEARS,
    valid_range: tuple[int, int] = VALID_COUNT_RANGE,
) -> DataFrame:
    """Reconcile each year's gold total to a corrected total that counts each section once.

    Corrections apply in column order, so no enrollment is subtracted twice: realign moved columns
    by header, then exclude subtotals and notes, out-of-range counts, duplicate rows from retried
    extractions, duplicate sections within a report, duplicate reports, and reports superseded by a
    later one for the same term. Reports with a date-stamped name are assigned the term that
    `calendar` has for that date. `of_unknown_term` is the part of the corrected total whose term
    cannot be resolved, so it may still include superseded reports.
    """
    total = F.zeroifnull(parse_count(F.col("Total")))
    bronze = with_file_metadata(to_bronze(sheet_rows)).filter(window.covers())
    with_positions = lookup_join(
        bronze, moved_columns(sheet_rows), [PATH_COLUMN], "left"
    )
    realigned = _realign(with_positions.withColumn("reported", total)).withColumn(
        "size", total
    )

    size = F.col("size")
    is_subtotal_or_note = all_of(map(F.isnull, TEXT_COLUMNS[2:]))
    valid_size = F.when(~is_subtotal_or_note & size.between(*valid_range), size)
    row_steps = {
        "gold_enrollments": F.sum("reported"),
        "moved_columns": F.sum(size),
        "subtotals_and_notes": F.sum(F.when(~is_subtotal_or_note, size)),
        "implausible_counts": F.sum(valid_size),
        "retried_rows": F.max(valid_size),
    }
    row_totals = realigned.groupBy(*ROW_KEY, *SECTION_KEY).agg(
        *(measure.alias(step) for step, measure in row_steps.items())
    )
    # Rows without a section code cannot be identified as duplicates, so keep them separate.
    fallback_key = F.when(F.isnull("Course_Section_Code"), F.col("sheet_row"))
    valid_row_number = F.when(F.isnotnull("retried_rows"), F.col("sheet_row"))
    first_valid_size = F.min_by("retried_rows", valid_row_number)
    step_sums = [F.sum(step).alias(step) for step in row_steps]
    file_totals = (
        row_totals.groupBy(PATH_COLUMN, *SECTION_KEY, fallback_key)
        .agg(*step_sums, first_valid_size.alias("size"))
        .groupBy(PATH_COLUMN)
        .agg(*step_sums, F.sum("size").alias("repeated_sections"))
    )
    classified = file_totals.join(
        _classify_files(sheet_rows, calendar, window), PATH_COLUMN, "left"
    )
    file_steps = {
        "copied_reports": F.when(F.isnotnull("standing"), F.col("repeated_sections")),
        "superseded_reports": F.when(
            F.col("standing") != "superseded", F.col("repeated_sections")
        ),
    }

    def sum_or_zero(column: str | Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    steps = [*row_steps, "repeated_sections", *file_steps]
    unknown_term_total = F.when(F.col("standing") == "no_term", F.col(steps[-1]))
    return (
        with_file_metadata(classified.withColumns(file_steps))
        .groupBy("year")
        .agg(
            sum_or_zero(steps[0]).alias(steps[0]),
            *(
                (sum_or_zero(step) - sum_or_zero(prev)).alias(step)
                for prev, step in pairwise(steps)
            ),
            sum_or_zero(steps[-1]).alias("corrected_enrollments"),
            sum_or_zero(unknown_term_total).alias("of_unknown_term"),
        )
    )


def _classify_files(
    sheet_rows: DataFrame, calendar: DataFrame, window: YearWindow
) -> DataFrame:
    """Classify each non-duplicate file in the window as 'latest', 'superseded' or 'no_term'."""
    window_rows = (
        with_file_metadata(sheet_rows)
        .filter(window.covers())
        .select(*sheet_rows.columns)
    )
    loaded_files = summarize_report_files(window_rows).filter(F.col("silver_rows") > 0)
    deduped = materialize(
        loaded_files.join(find_duplicate_files(window_rows), PATH_COLUMN, "anti")
    )
    resolved = deduped.join(
        resolve_stamped_terms(deduped, calendar), PATH_COLUMN, "left"
    ).withColumns(
        {
            "year": F.coalesce("resolved_year", "year"),
            "term": F.coalesce("resolved_term", "term"),
        }
    )
    latest = resolved.groupBy(*SERIES_KEY).agg(
        F.max_by(PATH_COLUMN, F.struct(*LANDING_ORDER)).alias("last")
    )
    status = (
        F.when(~has_period(), "no_term")
        .when(F.col(PATH_COLUMN) == F.col("last"), "latest")
        .otherwise("superseded")
    )
    return lookup_join(resolved, latest, SERIES_KEY).select(
        PATH_COLUMN, status.alias("standing")
    )


def _realign(bronze: DataFrame) -> DataFrame:
    def realign_column(position: int, name: str) -> Column:
        realigned_value = F.get(F.array(*CELL_COLUMNS), F.get("places", position))
        return F.when(F.isnull("places"), F.col(name)).otherwise(realigned_value)

    return bronze.withColumns(
        {name: realign_column(i, name) for i, name in enumerate(CELL_COLUMNS)}
    )
