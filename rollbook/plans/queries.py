"""Entry points that build the enrollment tables from the input tables in a data folder.

Each function runs the pipeline steps its table depends on. If `target` is given, tables and
checkpoints are persisted there in the `run_job` layout, and later calls process only new files.
Otherwise they are written to scratch space.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.periods import YearWindow
from rollbook.layout import COURSE_KEY
from rollbook.plans import job, star
from rollbook.plans.gold import DEFAULT_GOLD, Gold, course_ranking_order
from rollbook.plans.status import rule_failures, table_summary, compare_yearly_totals
from rollbook.sources import archive
from rollbook.sources.folders import materialize, scratch_folder
from rollbook.sources.reports import read_rules, read_silver
from rollbook.sources.tables import SHEET_ROWS, WORKBOOK_ARCHIVE
from rollbook.sources.warehouse import Warehouse
from rollbook.sources.workbooks import decode_workbooks

STANDARD_WINDOWS = (
    DEFAULT_GOLD,
    Gold(YearWindow(1998, 2013), top=10),
    Gold(YearWindow(2022, 2027), top=20),
)


def workbook_cell_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet rows of every archived workbook version as headerless text cells."""
    return decode_workbooks(
        archive.deduplicate_versions(WORKBOOK_ARCHIVE.read(spark, data_dir))
    )


def bronze_from_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill bronze from the workbook archive. As in a live run, each path is ingested once."""
    target = target or scratch_folder(spark, "target")
    landing = _restore_first_versions(spark, data_dir, target)
    warehouse = job.get_or_create_load(spark, target)
    job.load_bronze(warehouse, archive.stream_restored_rows(spark, landing))
    return warehouse.read(job.BRONZE)


def enrollment_run_from_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill all seven tables from the workbook archive and return a per-table summary."""
    target = target or scratch_folder(spark, "target")
    landing = _restore_first_versions(spark, data_dir, target)
    return table_summary(
        job.run_job(spark, landing, target, source=archive.stream_restored_rows)
    )


def enrollment_run_with_expectations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill all tables, validate against the standard rules and return failures per year."""
    target = target or scratch_folder(spark, "target")
    rules = read_rules(spark, data_dir)
    landing = _restore_first_versions(spark, data_dir, target)
    source = archive.stream_restored_rows
    warehouse = job.run_job(spark, landing, target, source=source, rules=rules)
    return rule_failures(warehouse, list(rules))


def enrollment_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a full refresh on the workbook archive and return the change in yearly totals."""
    target = scratch_folder(spark, "target")
    landing = _restore_first_versions(spark, data_dir, target)

    def run_and_read_totals(full_refresh: bool) -> DataFrame:
        warehouse = job.run_job(
            spark,
            landing,
            target,
            source=archive.stream_restored_rows,
            full_refresh=full_refresh,
        )
        return warehouse.read(DEFAULT_GOLD.enrollments_table)

    totals_before = materialize(run_and_read_totals(full_refresh=False))
    versions = WORKBOOK_ARCHIVE.read(spark, data_dir)
    archive.restore_files(versions, archive.get_latest_overwrites(versions), landing)
    return compare_yearly_totals(totals_before, run_and_read_totals(full_refresh=True))


def bronze_enrollment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the data rows of all reports as strings, with named columns and their source path."""
    return _load_bronze(spark, data_dir, target).read(job.BRONZE)


def silver_enrollment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return every bronze row, typed and dated, with missing values filled and flagged."""
    return _load_silver(spark, data_dir, target).read(job.SILVER)


def silver_enrollment_expectations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return an audit record per incomplete bronze row, showing its missing values and source."""
    warehouse = _load_bronze(spark, data_dir, target)
    job.load_audit(warehouse)
    return warehouse.read(job.AUDIT)


def gold_total_ugrad(
    spark: SparkSession,
    data_dir: str,
    gold: Gold = DEFAULT_GOLD,
    target: str | None = None,
) -> DataFrame:
    """Return undergraduate enrollments per year."""
    warehouse = _load_silver(spark, data_dir, target)
    return job.refresh_ugrad(warehouse, warehouse.read(job.SILVER), gold).orderBy(
        "year"
    )


def gold_total_enrollments(
    spark: SparkSession,
    data_dir: str,
    gold: Gold = DEFAULT_GOLD,
    target: str | None = None,
) -> DataFrame:
    """Return enrollments per year across all student categories."""
    warehouse = _load_silver(spark, data_dir, target)
    return job.refresh_enrollments(warehouse, warehouse.read(job.SILVER), gold).orderBy(
        "year"
    )


def gold_top_courses(
    spark: SparkSession,
    data_dir: str,
    gold: Gold = DEFAULT_GOLD,
    target: str | None = None,
) -> DataFrame:
    """Return the top N courses in descending order of enrollment."""
    warehouse = _load_silver(spark, data_dir, target)
    top_courses = job.refresh_top_courses(warehouse, warehouse.read(job.SILVER), gold)
    return top_courses.orderBy(*course_ranking_order())


def gold_top_courses_by_year(
    spark: SparkSession,
    data_dir: str,
    gold: Gold = DEFAULT_GOLD,
    target: str | None = None,
) -> DataFrame:
    """Break down the top N courses by year, term and student category, highest total first."""
    warehouse = _load_silver(spark, data_dir, target)
    breakdown = job.refresh_breakdown(warehouse, warehouse.read(job.SILVER), gold)
    return breakdown.orderBy(F.desc("Total_enrollments"), "year", "term", *COURSE_KEY)


def gold_for_year_windows(
    spark: SparkSession,
    data_dir: str,
    layers: Sequence[Gold] = STANDARD_WINDOWS,
    target: str | None = None,
) -> DataFrame:
    """Write all gold tables for several year windows and return the ranked top courses of each."""
    warehouse = _load_silver(spark, data_dir, target)
    job.refresh_gold(warehouse, layers)

    def read_top_courses(gold: Gold) -> DataFrame:
        labels = {
            "year_from": gold.window.first,
            "year_to": gold.window.last,
            "top": gold.top,
        }
        top_courses = warehouse.read(gold.top_courses_table)
        return top_courses.withColumns(
            {name: F.lit(value) for name, value in labels.items()}
        )

    rank_window = Window.partitionBy("year_from", "year_to", "top").orderBy(
        *course_ranking_order()
    )
    position = F.row_number().over(rank_window).alias("position")
    combined = reduce(DataFrame.union, map(read_top_courses, layers))
    return combined.select(
        "year_from", "year_to", position, *COURSE_KEY, "total_enrollments"
    )


def enrollment_star_schema(
    spark: SparkSession,
    data_dir: str,
    cutover: date = date(2020, 1, 1),
    target: str | None = None,
) -> DataFrame:
    """Publish silver as a star schema in two loads: rows landed before `cutover`, then the rest."""
    warehouse = Warehouse(spark, target)
    silver = read_silver(spark, data_dir)
    is_historical = F.col("landed_at").cast("date") < cutover
    star.publish_load(warehouse, silver.filter(is_historical), 1)
    star.publish_load(warehouse, silver.filter(~is_historical), 2)
    return star.read_denormalized_facts(warehouse)


def _restore_first_versions(spark: SparkSession, data_dir: str, target: str) -> str:
    landing = f"{target}/landing"
    versions = WORKBOOK_ARCHIVE.read(spark, data_dir)
    archive.restore_files(versions, archive.get_first_versions(versions), landing)
    return landing


def _load_bronze(spark: SparkSession, data_dir: str, target: str | None) -> Warehouse:
    warehouse = job.get_or_create_load(spark, target or scratch_folder(spark, "target"))
    job.load_bronze(warehouse, SHEET_ROWS.stream(spark, data_dir))
    return warehouse


def _load_silver(spark: SparkSession, data_dir: str, target: str | None) -> Warehouse:
    warehouse = _load_bronze(spark, data_dir, target)
    job.load_silver(warehouse)
    return warehouse
