"""Post-run table summaries for logging and reconciliation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.layout import VIOLATION_FLAG, NO_YEAR, PATH_COLUMN
from rollbook.operators.expectations import fails_rule
from rollbook.operators.layers import with_file_metadata
from rollbook.plans.gold import DEFAULT_GOLD, Gold
from rollbook.plans.job import AUDIT, BRONZE, SILVER
from rollbook.sources.warehouse import Table, Warehouse
from rollbook.streaming.gates import QUARANTINE_COPIES


def table_summary(warehouse: Warehouse, gold: Gold = DEFAULT_GOLD) -> DataFrame:
    """Return each table's quality tier, row count and, for typed tables, enrollment total."""
    measures = {
        BRONZE: None,
        SILVER: "Total",
        AUDIT: None,
        gold.ugrad_table: "total_ugrad_enrollments",
        gold.enrollments_table: "total_enrollments",
        gold.top_courses_table: "total_enrollments",
        gold.breakdown_table: "Total_enrollments",
    }

    def summarize(table: Table, measure: str | None) -> DataFrame:
        quality = warehouse.properties_of(table).get("quality")
        enrollments = F.coalesce(F.sum(measure), F.lit(0)) if measure else F.lit(None)
        return warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(quality).cast("string").alias("quality"),
            F.count("*").alias("row_count"),
            enrollments.cast("bigint").alias("enrollments"),
        )

    return reduce(DataFrame.union, map(summarize, measures, measures.values()))


def reconcile_layers(warehouse: Warehouse, gold: Gold = DEFAULT_GOLD) -> DataFrame:
    """Return row counts and enrollment totals by layer and year, with undated files as year 0.

    After a completed run, bronze and silver row counts match, as do the audit and flagged counts.
    """
    bronze_files = (
        warehouse.read(BRONZE)
        .groupBy(PATH_COLUMN)
        .agg(F.count("*").alias("bronze_rows"))
    )
    layer_stats = [
        with_file_metadata(bronze_files).select("year", "bronze_rows"),
        warehouse.read(SILVER)
        .groupBy("year")
        .agg(
            F.count("*").alias("silver_rows"),
            F.count_if(VIOLATION_FLAG).alias("flagged_rows"),
            F.sum("Total").alias("silver_total"),
        ),
        warehouse.read(AUDIT).groupBy("year").agg(F.count("*").alias("audit_rows")),
        warehouse.read(gold.enrollments_table).withColumnRenamed(
            "total_enrollments", "gold_total"
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_stats
    )
    metrics = (
        "bronze_rows",
        "silver_rows",
        "flagged_rows",
        "audit_rows",
        "silver_total",
    )
    return combined.groupBy(F.coalesce("year", F.lit(NO_YEAR)).alias("year")).agg(
        *(F.coalesce(F.sum(metric), F.lit(0)).alias(metric) for metric in metrics),
        F.sum("gold_total").alias("gold_total"),
    )


def rule_failures(
    warehouse: Warehouse, rule_names: Sequence[str], gold: Gold = DEFAULT_GOLD
) -> DataFrame:
    """Summarize a run with rules by year: silver rows, quarantine, rule failures and gold total."""
    measures = {
        "quarantined_rows": F.count("*"),
        "quarantined_enrollments": F.sum("Total"),
        **{f"failed_{name}": F.count_if(fails_rule(name)) for name in rule_names},
    }
    silver_counts = (
        warehouse.read(SILVER).groupBy("year").agg(F.count("*").alias("silver_rows"))
    )
    quarantine_by_year = warehouse.read(QUARANTINE_COPIES).groupBy("year")
    failures = quarantine_by_year.agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    gold_totals = warehouse.read(gold.enrollments_table).toDF("year", "gold_total")
    return (
        silver_counts.join(failures, "year", "left")
        .fillna(0)
        .join(gold_totals, "year", "left")
    )


def compare_yearly_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the per-year difference between two snapshots of the yearly enrollments table."""
    joined = before.withColumnRenamed("total_enrollments", "total_before").join(
        after.withColumnRenamed("total_enrollments", "total_after"), "year", "full"
    )
    return joined.withColumn(
        "difference", F.zeroifnull("total_after") - F.zeroifnull("total_before")
    )
