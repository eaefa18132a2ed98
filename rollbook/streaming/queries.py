"""Streaming jobs that process all available input in a data directory and then stop.

Each function returns the table it maintains. With a `target`, tables and checkpoints persist there
and the next call processes only new files. Otherwise they are written to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.periods import REPORTING_YEARS, YearWindow
from rollbook.operators.layers import to_bronze
from rollbook.plans.gold import DEFAULT_GOLD, Gold
from rollbook.sources.reports import read_rules, stream_silver
from rollbook.sources.tables import (
    ACADEMIC_TERMS,
    ACADEMIC_UNITS,
    COURSE_CATALOG,
    SHEET_ROWS,
    WORKBOOK_ARCHIVE,
)
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming import gates, live, merges, repeats, replay


def expectation_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the silver rows that pass and fail the null, range and referential integrity rules."""
    warehouse = Warehouse(spark, target)
    rules = read_rules(spark, data_dir)
    gates.record_metrics(warehouse, stream_silver(spark, data_dir), rules)
    return gates.aggregate_metrics(warehouse, rules)


def expectation_drop_and_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Accept or quarantine each silver row, and return its destination and failed rules."""
    warehouse = Warehouse(spark, target)
    rules = read_rules(spark, data_dir)
    gates.validate_and_route_rows(warehouse, stream_silver(spark, data_dir), rules)
    return gates.read_gate_decisions(warehouse)


def quarantine_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Repair quarantined rows from the catalog and calendar, and return each row's outcome."""
    warehouse = Warehouse(spark, target)
    rules = read_rules(spark, data_dir)
    gates.validate_and_route_rows(warehouse, stream_silver(spark, data_dir), rules)
    lookups = (COURSE_CATALOG, ACADEMIC_UNITS, ACADEMIC_TERMS)
    replay.replay_quarantine(
        warehouse, rules, *(table.read(spark, data_dir) for table in lookups)
    )
    return replay.read_replay_outcomes(warehouse)


def stream_year_totals(
    spark: SparkSession,
    data_dir: str,
    window: YearWindow = REPORTING_YEARS,
    target: str | None = None,
) -> DataFrame:
    """Incrementally compute row counts and enrollment totals per year."""
    silver_df = stream_silver(spark, data_dir)
    return live.update_year_totals(Warehouse(spark, target), silver_df, window)


def stream_top_courses(
    spark: SparkSession,
    data_dir: str,
    gold: Gold = DEFAULT_GOLD,
    target: str | None = None,
) -> DataFrame:
    """Incrementally compute each year's top courses by enrollment (five by default)."""
    silver_df = stream_silver(spark, data_dir)
    return live.update_top_courses(Warehouse(spark, target), silver_df, gold)


def stream_weekly_quality(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute file counts, row counts and the share of incomplete rows per landing week."""
    return live.update_weekly_quality(
        Warehouse(spark, target), SHEET_ROWS.stream(spark, data_dir)
    )


def stream_drop_repeated_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate bronze rows within each source file."""
    warehouse = Warehouse(spark, target)
    repeats.append_distinct_rows(
        warehouse, to_bronze(SHEET_ROWS.stream(spark, data_dir))
    )
    return repeats.read_distinct_bronze(warehouse)


def current_section_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert and return the latest reported values for each school, term and section."""
    warehouse = Warehouse(spark, target)
    merges.upsert_sections(warehouse, stream_silver(spark, data_dir))
    return merges.current_sections(warehouse)


def replace_overwritten_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load bronze rows from the latest readable version of each archived workbook."""
    warehouse = Warehouse(spark, target)
    merges.replace_workbooks(warehouse, WORKBOOK_ARCHIVE.stream(spark, data_dir))
    return merges.read_latest_bronze(warehouse)
