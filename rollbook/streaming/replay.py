"""Replay the quality gate's quarantine: repair rows, revalidate them, and accept those that pass.

A replay updates two tables, which Parquet cannot do atomically. The validation results are
therefore staged first, and both tables are then written from them idempotently. Each replay starts
by completing any interrupted one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.layout import VIOLATION_FLAG, NO_YEAR, PATH_COLUMN, ROW_KEY
from rollbook.operators.expectations import (
    FAILED_RULES,
    Rules,
    passes_all_rules,
    with_failed_rules,
)
from rollbook.operators.joins import lookup_join
from rollbook.operators.layers import MISSING_CELLS, with_file_metadata
from rollbook.quality.lookups import (
    CATALOG_COLUMN_MAP,
    resolve_stamped_terms,
    with_catalog_descriptions,
)
from rollbook.sources.folders import make_folder, glob_paths
from rollbook.sources.versions import VersionedFolders
from rollbook.sources.warehouse import BATCH_ID, Warehouse
from rollbook.streaming.gates import ACCEPTED, FAILED_BEFORE, QUARANTINE


def replay_quarantine(
    warehouse: Warehouse,
    rules: Rules,
    catalog: DataFrame,
    units: DataFrame,
    calendar: DataFrame,
) -> None:
    """Fill missing names and departments from the catalog, and terms from the files' date stamps.

    Call only while the quality gate is idle and caught up. Rows accepted by replay n have batch id -n.
    """
    replays = VersionedFolders(
        warehouse.spark, warehouse.checkpoint_of(QUARANTINE), "replay"
    )
    _publish_latest(warehouse, replays)

    repaired = _fill_missing_terms(
        _fill_missing_descriptions(warehouse.read(QUARANTINE), catalog, units), calendar
    )
    is_incomplete = (F.size(MISSING_CELLS) > 0) | (F.col("year") == NO_YEAR)
    original_failures = F.coalesce(FAILED_BEFORE, FAILED_RULES)
    repaired = repaired.withColumns(
        {VIOLATION_FLAG: is_incomplete, FAILED_BEFORE: original_failures}
    )
    folder = replays.begin()
    validated = with_failed_rules(repaired.drop(FAILED_RULES), rules)
    validated.write.partitionBy(BATCH_ID).mode("append").parquet(folder)
    replays.complete(folder)
    _publish_latest(warehouse, replays)


def read_replay_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return every replayed row after repair, with its original and remaining rule failures."""
    accepted = warehouse.read(ACCEPTED).withColumn(FAILED_RULES, F.lit(""))
    combined = accepted.unionByName(warehouse.read(QUARANTINE).drop(MISSING_CELLS))
    return combined.filter(F.isnotnull(FAILED_BEFORE)).select(
        *ROW_KEY,
        *("Course_ID", "Course_Name", "Course_Department", "year", "term", "Total"),
        FAILED_BEFORE,
        F.col(FAILED_RULES).alias("failed_after"),
        F.when(passes_all_rules(), "accepted")
        .otherwise("quarantine")
        .alias("destination"),
    )


def _fill_missing_descriptions(
    df: DataFrame, catalog: DataFrame, units: DataFrame
) -> DataFrame:
    def fill_from_catalog(name: str) -> Column:
        catalog_value = F.when(
            F.array_contains(MISSING_CELLS, name), F.col(CATALOG_COLUMN_MAP[name])
        )
        return F.coalesce(catalog_value, name)

    resolved_cells = F.array(
        *(
            F.when(F.isnotnull(source), name)
            for name, source in CATALOG_COLUMN_MAP.items()
        )
    )
    updates = {name: fill_from_catalog(name) for name in CATALOG_COLUMN_MAP}
    updates[MISSING_CELLS] = F.array_except(MISSING_CELLS, resolved_cells)
    return (
        with_catalog_descriptions(df, catalog, units)
        .withColumns(updates)
        .select(*df.columns)
    )


def _fill_missing_terms(df: DataFrame, calendar: DataFrame) -> DataFrame:
    resolved_terms = resolve_stamped_terms(
        with_file_metadata(df.select(PATH_COLUMN).distinct()), calendar
    )
    updates = {name: F.coalesce(f"resolved_{name}", name) for name in ("year", "term")}
    return (
        lookup_join(df, resolved_terms, [PATH_COLUMN], "left")
        .withColumns(updates)
        .select(*df.columns)
    )


def _publish_latest(warehouse: Warehouse, replays: VersionedFolders) -> None:
    spark, folder = warehouse.spark, replays.current()
    if folder is None or glob_paths(spark, folder, "_published"):
        return
    schema = warehouse.read(QUARANTINE).schema
    validated = spark.read.schema(schema).parquet(folder)
    accepted = validated.filter(passes_all_rules()).select(
        *warehouse.read(ACCEPTED).columns
    )
    warehouse.append_batch(
        ACCEPTED, accepted.drop(BATCH_ID), -replays.number_of(folder)
    )
    # Rewrite each batch separately, since the gate may have added new batches after an interruption.
    for (batch_id,) in validated.select(BATCH_ID).distinct().collect():
        rejected = validated.filter(~passes_all_rules() & (F.col(BATCH_ID) == batch_id))
        warehouse.append_batch(QUARANTINE, rejected.drop(BATCH_ID), batch_id)
    make_folder(spark, f"{folder}/_published")
