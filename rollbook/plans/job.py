"""The pipeline that loads reports from a landing folder into seven tables.

    landing folder --> bronze_enrollment --> silver_enrollment --> four gold tables
                                         +-> silver_enrollment_expectations
                                         +-> metrics and quarantine, if rules are given

Bronze, silver and audit are each appended to by a checkpointed stream, so runs are incremental and
rerunning resumes an interrupted run. Gold is fully recomputed on every run.
"""

import warnings
from collections.abc import Callable, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.layout import BRONZE_COLUMNS, PATH_COLUMN, SILVER_COLUMNS
from rollbook.operators.expectations import Rules
from rollbook.operators.layers import to_audit, to_bronze, to_silver
from rollbook.plans.gold import DEFAULT_GOLD, Gold
from rollbook.plans.retractions import (
    RETRACTED,
    set_ingestion_load,
    get_ingestion_load,
    read_retracted_paths,
    exclude_retracted,
)
from rollbook.session import bounded_tasks, run_concurrently
from rollbook.sources.folders import make_folder, temporary_scratch
from rollbook.sources.landing import skipped_files
from rollbook.sources.versions import VersionedFolders
from rollbook.sources.warehouse import Table, Warehouse, get_database_name
from rollbook.sources.workbooks import stream_workbook_rows
from rollbook.streaming.gates import copy_failures_to_quarantine
from rollbook.streaming.sinks import append_to

# Reads a landing folder as a stream of sheet rows.
Source = Callable[[SparkSession, str], DataFrame]

BRONZE = Table(
    "bronze_enrollment",
    "Data rows of the landed reports, as text, with the file they came from",
    quality="bronze",
)
SILVER = Table(
    "silver_enrollment",
    "Every bronze row, typed and dated, with gaps filled and flagged",
    quality="silver",
    partition_by=("year",),
    columns=SILVER_COLUMNS,
)
AUDIT = Table(
    "silver_enrollment_expectations",
    "A copy of each incomplete bronze row that tells which values were missing",
    quality="silver",
)
SKIPPED = Table(
    "skipped_files", "Files in the landing folder that the job does not read, and why"
)


def run_job(
    spark: SparkSession,
    landing: str,
    target: str,
    *,
    source: Source = stream_workbook_rows,
    gold: Sequence[Gold] = (DEFAULT_GOLD,),
    database: str | None = None,
    full_refresh: bool = False,
    rules: Rules | None = None,
) -> Warehouse:
    """Incrementally load the reports in `landing` into the tables under `target`.

    Each path is ingested once, so later overwrites are not detected. Use `full_refresh` to pick
    them up: it rebuilds all tables from the folder's current contents in a new load, which replaces
    the old one only once it is complete. Empty and hidden files are skipped with a warning and
    recorded in the `skipped_files` table.

    If `rules` are given, every silver row is also validated. Failing rows are copied to a
    quarantine table and counted in a metrics table, but remain in silver and gold. Reports removed
    by `retract_reports` stay excluded, even after a full refresh.
    """
    pending_load = current_load = get_or_create_load(spark, target, database)
    if full_refresh:
        pending_load = _begin_load(spark, target)
        if current_load.has_version(RETRACTED):
            pending_load.replace(RETRACTED, read_retracted_paths(current_load))
    load_bronze(pending_load, source(spark, landing))
    warehouse = _finalize_load(pending_load, target, gold, database, rules)
    if source is stream_workbook_rows:
        record_skipped_files(warehouse, landing)
    return warehouse


def retract_reports(
    spark: SparkSession,
    target: str,
    paths: DataFrame | Sequence[str],
    *,
    gold: Sequence[Gold] = (DEFAULT_GOLD,),
    database: str | None = None,
    rules: Rules | None = None,
) -> Warehouse:
    """Remove reports from the tables under `target` and exclude them from future runs.

    `paths` holds exact `source_file_path` values, as a list or a DataFrame with that column. The
    files need not have landed yet. Nulls and already retracted paths are ignored. See `run_job`
    for the other arguments.

    No report is re-read, but all remaining rows are copied to a new load, so batch paths into a
    single call. Readers see the old load until the new one is complete. Retry the call if it
    fails.
    """
    if isinstance(paths, str):
        raise TypeError("give the paths as a list or a DataFrame")
    if not isinstance(paths, DataFrame):
        paths = spark.createDataFrame(
            [(path,) for path in paths], f"{PATH_COLUMN} string"
        )
    current_load = open_tables(spark, target, gold=gold, database=database)
    new_paths = exclude_retracted(
        current_load,
        paths.select(PATH_COLUMN).filter(F.isnotnull(PATH_COLUMN)).distinct(),
    )
    if new_paths.isEmpty():
        return current_load

    pending_load = _begin_load(spark, target)
    ingestion_load = get_ingestion_load(current_load)
    pending_load.replace(RETRACTED, read_retracted_paths(current_load).union(new_paths))
    set_ingestion_load(pending_load, ingestion_load)
    ingestion_load.declare(BRONZE, current_load.read(BRONZE).schema)
    append_to(
        pending_load,
        BRONZE,
        exclude_retracted(pending_load, ingestion_load.stream(BRONZE)),
    )
    return _finalize_load(pending_load, target, gold, database, rules)


def open_tables(
    spark: SparkSession,
    target: str,
    *,
    gold: Sequence[Gold] = (DEFAULT_GOLD,),
    database: str | None = None,
) -> Warehouse:
    """Register the existing tables under `target` in a session without a shared metastore."""
    if not _get_load_versions(spark, target).current():
        raise FileNotFoundError(f"no run of the job into {target} has finished")
    warehouse = get_or_create_load(spark, target, database)
    bronze = spark.createDataFrame(
        [], ", ".join(f"{name} string" for name in BRONZE_COLUMNS)
    )
    warehouse.declare(BRONZE, bronze.schema)
    warehouse.declare(SILVER, to_silver(bronze).select(*SILVER_COLUMNS).schema)
    warehouse.declare(AUDIT, to_audit(bronze).schema)
    if warehouse.has_version(RETRACTED):
        warehouse.declare(RETRACTED, read_retracted_paths(warehouse).schema)
    for table in (table for layer in gold for table in layer.tables):
        warehouse.declare(
            table, spark.read.parquet(warehouse.location_of(table)).schema
        )
    return warehouse


def get_or_create_load(
    spark: SparkSession, target: str, database: str | None = None
) -> Warehouse:
    """The warehouse of the last complete load under `target`, or else of the first one.

    Tables and checkpoints of a load share one numbered folder. Earlier loads are not removed.
    """
    load_versions = _get_load_versions(spark, make_folder(spark, target))
    location = load_versions.current() or load_versions.folder(1)
    return Warehouse(
        spark, location, database or get_database_name(load_versions.parent)
    )


def load_bronze(warehouse: Warehouse, sheet_rows: DataFrame) -> None:
    """Incrementally append the data rows from a stream of sheet rows to bronze."""
    df = to_bronze(sheet_rows).select(*BRONZE_COLUMNS)
    ingestion_load = get_ingestion_load(warehouse)
    append_to(ingestion_load, BRONZE, exclude_retracted(warehouse, df))
    if ingestion_load is not warehouse:
        append_to(
            warehouse,
            BRONZE,
            exclude_retracted(warehouse, ingestion_load.stream(BRONZE)),
        )


def load_silver(warehouse: Warehouse) -> None:
    """Transform unprocessed bronze rows and append them to silver."""
    append_to(
        warehouse, SILVER, to_silver(warehouse.stream(BRONZE)).select(*SILVER_COLUMNS)
    )


def load_audit(warehouse: Warehouse) -> None:
    """Append unprocessed bronze rows with missing values to the audit table."""
    append_to(warehouse, AUDIT, to_audit(warehouse.stream(BRONZE)))


def check_rules(warehouse: Warehouse, rules: Rules) -> None:
    """Convert unprocessed bronze rows to silver rows and validate them against `rules`."""
    copy_failures_to_quarantine(warehouse, to_silver(warehouse.stream(BRONZE)), rules)


def record_skipped_files(warehouse: Warehouse, landing: str) -> None:
    """Record and warn about skipped files. The table is not created until a file is skipped."""
    with temporary_scratch(warehouse.spark):
        skipped = skipped_files(warehouse.spark, landing)
        if (count := skipped.count()) or warehouse.has(SKIPPED):
            warehouse.replace(SKIPPED, skipped)
    if count:
        warnings.warn(
            f"{count} landed files were not read; see {warehouse.name_of(SKIPPED)}"
        )


def refresh_gold(
    warehouse: Warehouse, layers: Sequence[Gold] = (DEFAULT_GOLD,)
) -> None:
    """Overwrite the four tables of each gold layer from a single snapshot of silver."""
    silver = warehouse.read(SILVER)
    # Layers that differ only in their top-N limit share the two yearly tables.
    yearly_layers = {Gold(gold.window) for gold in layers}
    steps = [
        *product([refresh_breakdown], set(layers)),
        *product([refresh_ugrad, refresh_enrollments], yearly_layers),
    ]
    refreshes = (partial(step, warehouse, silver, gold) for step, gold in steps)
    # The steps share the session config, so the task bounds must stay set until all have finished.
    with bounded_tasks(silver):
        run_concurrently(warehouse.spark, *refreshes)


def refresh_ugrad(warehouse: Warehouse, silver: DataFrame, gold: Gold) -> DataFrame:
    return warehouse.replace(gold.ugrad_table, gold.ugrad_by_year(silver))


def refresh_enrollments(
    warehouse: Warehouse, silver: DataFrame, gold: Gold
) -> DataFrame:
    return warehouse.replace(gold.enrollments_table, gold.enrollments_by_year(silver))


def refresh_top_courses(
    warehouse: Warehouse, silver: DataFrame, gold: Gold
) -> DataFrame:
    """Overwrite the top-N table. Task size is bounded, as each task holds one sum per course."""
    with bounded_tasks(silver):
        return warehouse.replace(gold.top_courses_table, gold.top_courses(silver))


def refresh_breakdown(warehouse: Warehouse, silver: DataFrame, gold: Gold) -> DataFrame:
    """Overwrite the top-N table and then its breakdown, so courses are ranked only once."""
    top_courses = refresh_top_courses(warehouse, silver, gold)
    return warehouse.replace(gold.breakdown_table, gold.breakdown(silver, top_courses))


def _get_load_versions(spark: SparkSession, target: str) -> VersionedFolders:
    return VersionedFolders(spark, target, "load")


def _begin_load(spark: SparkSession, target: str) -> Warehouse:
    """Start a new load under separate table names, so readers still see the previous one."""
    return Warehouse(spark, _get_load_versions(spark, target).begin())


def _finalize_load(
    pending_load: Warehouse,
    target: str,
    gold: Sequence[Gold],
    database: str | None,
    rules: Rules | None,
) -> Warehouse:
    """Update all tables downstream of bronze, then publish the load to readers."""
    spark = pending_load.spark
    steps = [
        load_silver,
        load_audit,
        *([partial(check_rules, rules=rules)] if rules else []),
    ]
    run_concurrently(spark, *(partial(step, pending_load) for step in steps))
    refresh_gold(pending_load, gold)
    _get_load_versions(spark, target).complete(pending_load.location)

    warehouse = get_or_create_load(spark, target, database)
    if warehouse.database != pending_load.database:
        warehouse.take_over(pending_load)
    return warehouse
