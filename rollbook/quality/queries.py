"""Data quality queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.periods import REPORTING_YEARS, YearWindow
from rollbook.layout import PATH_COLUMN
from rollbook.operators.expectations import VALID_COUNT_RANGE
from rollbook.operators.files import summarize_report_files
from rollbook.operators.layers import cast_and_fill_cells
from rollbook.plans.gold import DEFAULT_GOLD, Gold
from rollbook.quality import cells, corrections, deliveries, lookups, rows, sheets
from rollbook.sources.reports import read_bronze, read_silver
from rollbook.sources.tables import (
    ACADEMIC_TERMS,
    ACADEMIC_UNITS,
    COURSE_CATALOG,
    SHEET_ROWS,
    WORKBOOK_ARCHIVE,
)
from rollbook.sources.warehouse import Warehouse


def workbook_intake_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check that each archived workbook version is readable and quarantine those that are not."""
    return deliveries.validate_workbooks(
        Warehouse(spark, target), WORKBOOK_ARCHIVE.read(spark, data_dir)
    )


def report_file_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report file with the file name, year and term parsed from its path."""
    return _files(spark, data_dir).select(PATH_COLUMN, "filename", "year", "term")


def duplicate_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that landed again under another path and are therefore double-counted."""
    return deliveries.find_duplicate_files(SHEET_ROWS.read(spark, data_dir))


def gold_coverage_by_folder(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Summarize how much of each school's data is included in or excluded from gold."""
    return deliveries.gold_coverage(_files(spark, data_dir), window)


def top_course_lineage(
    spark: SparkSession, data_dir: str, gold: Gold = DEFAULT_GOLD
) -> DataFrame:
    """Trace the totals of the five largest courses back to their source files."""
    return deliveries.top_course_sources(read_bronze(spark, data_dir), gold)


def gold_correction_bridge(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Reconcile each year's gold total with the total for actual sections, broken down by cause."""
    calendar = ACADEMIC_TERMS.read(spark, data_dir)
    return corrections.correction_bridge(
        SHEET_ROWS.read(spark, data_dir), calendar, window
    )


def realigned_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from reports with swapped or missing columns, remapped by header name."""
    return corrections.realign_rows(SHEET_ROWS.read(spark, data_dir))


def school_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each school's reports that are undated, are late, or fail header or footer checks."""
    return sheets.delivery_scorecard(SHEET_ROWS.read(spark, data_dir))


def dropped_rows_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that bronze keeps and drops in each file, by drop reason."""
    return sheets.count_row_outcomes(SHEET_ROWS.read(spark, data_dir))


def header_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each report's header against the column order that bronze expects."""
    return sheets.check_headers(SHEET_ROWS.read(spark, data_dir))


def footer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report's loaded row count and enrollment total with its footer."""
    return sheets.reconcile_footers(SHEET_ROWS.read(spark, data_dir))


def late_report_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's delay from run date to landing, flagging delays over 30 days."""
    return sheets.arrival_delays(SHEET_ROWS.read(spark, data_dir))


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each report from its values."""
    return cells.infer_column_types(read_bronze(spark, data_dir))


def lossy_count_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find count strings that silver zeroes or truncates without setting the violation flag."""
    return cells.lossy_counts(read_bronze(spark, data_dir))


def null_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null frequency of each audited column by year."""
    return cells.null_profile(read_bronze(spark, data_dir))


def count_range_violations(
    spark: SparkSession, data_dir: str, valid_range: tuple[int, int] = VALID_COUNT_RANGE
) -> DataFrame:
    """Return counts outside `valid_range` (default 0 to 5000), with their file, row and column."""
    return rows.find_out_of_range_counts(
        cast_and_fill_cells(read_bronze(spark, data_dir)), valid_range
    )


def total_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose Total differs from the sum of their student categories."""
    return rows.find_total_mismatches(read_silver(spark, data_dir))


def repeated_section_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate section keys within a report and the excess enrollment they add."""
    return rows.repeated_sections(cast_and_fill_cells(read_bronze(spark, data_dir)))


def section_size_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported section sizes that are outliers for their course."""
    return rows.find_size_outliers(cast_and_fill_cells(read_bronze(spark, data_dir)))


def audit_review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of 25 incomplete rows per year for manual review."""
    return rows.review_sample(read_silver(spark, data_dir), seed=seed)


def unknown_course_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported course IDs that are missing from the catalog."""
    catalog = COURSE_CATALOG.read(spark, data_dir)
    return lookups.find_unknown_courses(read_bronze(spark, data_dir), catalog)


def unknown_term_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose year and term are missing from the academic calendar."""
    return lookups.find_unknown_terms(
        _files(spark, data_dir), ACADEMIC_TERMS.read(spark, data_dir)
    )


def missing_term_reports(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Return the terms for which a school has not delivered a report."""
    calendar = ACADEMIC_TERMS.read(spark, data_dir)
    return lookups.find_missing_terms(_files(spark, data_dir), calendar, window)


def term_from_date_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the academic term of each report whose file name has a date stamp but no term."""
    calendar = ACADEMIC_TERMS.read(spark, data_dir)
    return lookups.resolve_stamped_terms(_files(spark, data_dir), calendar)


def repair_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows missing a course name or department, filled from the catalog where possible."""
    return lookups.repair_descriptions(
        read_bronze(spark, data_dir),
        COURSE_CATALOG.read(spark, data_dir),
        ACADEMIC_UNITS.read(spark, data_dir),
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_report_files(SHEET_ROWS.read(spark, data_dir))
