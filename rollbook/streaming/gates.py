"""Data quality gates for the silver stream: record metrics, copy or route failures to quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.layout import PATH_COLUMN, ROW_KEY, SILVER_COLUMNS
from rollbook.operators.expectations import (
    FAILED_RULES,
    Rules,
    passes_all_rules,
    compute_rule_metrics,
    with_failed_rules,
)
from rollbook.operators.layers import MISSING_CELLS
from rollbook.session import run_concurrently
from rollbook.sources.warehouse import BATCH_ID, Table, Warehouse
from rollbook.streaming.sinks import for_each_batch

# The rules that a row failed on first validation; null until the quarantine is replayed.
FAILED_BEFORE = "failed_before"

CHECKED = Table(
    "silver_enrollment_checked",
    "Every silver row with its origin and the names of the rules it fails",
    quality="silver",
    partition_by=(BATCH_ID,),
)
METRICS = Table(
    "expectation_batch_metrics",
    "Rows that passed and failed each rule, per stream batch",
    partition_by=(BATCH_ID,),
)
ACCEPTED = Table(
    "silver_enrollment_accepted",
    "Silver rows that pass every rule",
    quality="silver",
    partition_by=(BATCH_ID,),
)
QUARANTINE = Table(
    "silver_enrollment_quarantine",
    "Silver rows that fail a rule, with the reasons",
    quality="silver",
    partition_by=(BATCH_ID,),
)
QUARANTINE_COPIES = Table(
    "expectation_quarantine",
    "A copy of each silver row that fails a rule, with its file and the reasons",
    quality="silver",
    partition_by=(BATCH_ID,),
)


def copy_failures_to_quarantine(
    warehouse: Warehouse, silver_df: DataFrame, rules: Rules
) -> None:
    """Copy a silver stream's invalid rows to quarantine and record rule metrics per micro-batch."""
    stream_df = silver_df.select(*SILVER_COLUMNS, PATH_COLUMN)
    warehouse.declare(
        QUARANTINE_COPIES, stream_df.withColumn(FAILED_RULES, F.lit("")).schema
    )
    warehouse.declare(
        METRICS,
        compute_rule_metrics(warehouse.read(QUARANTINE_COPIES), list(rules)).schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = with_failed_rules(batch_df, rules).filter(~passes_all_rules())
        warehouse.append_batch(QUARANTINE_COPIES, invalid_df, batch_id)
        metrics_df = compute_rule_metrics(
            warehouse.read_batch(QUARANTINE_COPIES, batch_id), list(rules)
        )
        passed_count = batch_df.count() - F.col("failed_rows")
        warehouse.append_batch(
            METRICS, metrics_df.withColumn("passed_rows", passed_count), batch_id
        )

    for_each_batch(warehouse, QUARANTINE_COPIES, stream_df, write_batch)


def record_metrics(warehouse: Warehouse, silver_df: DataFrame, rules: Rules) -> None:
    """Write every row of a silver stream and record rule metrics per micro-batch."""
    stream_df = silver_df.select(*SILVER_COLUMNS, *ROW_KEY)
    warehouse.declare(CHECKED, stream_df.withColumn(FAILED_RULES, F.lit("")).schema)
    warehouse.declare(
        METRICS, compute_rule_metrics(warehouse.read(CHECKED), list(rules)).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.append_batch(CHECKED, with_failed_rules(batch_df, rules), batch_id)
        # Count the written rows for exact metrics; accumulators would double-count retried tasks.
        written_df = warehouse.read_batch(CHECKED, batch_id)
        warehouse.append_batch(
            METRICS, compute_rule_metrics(written_df, list(rules)), batch_id
        )

    for_each_batch(warehouse, CHECKED, stream_df, write_batch)


def aggregate_metrics(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Sum pass and fail counts per rule across all batches, returning zeros if none has run."""
    zero_metrics_df = compute_rule_metrics(
        warehouse.read(CHECKED).filter(F.lit(False)), list(rules)
    )
    return (
        warehouse.read(METRICS)
        .drop(BATCH_ID)
        .unionByName(zero_metrics_df)
        .groupBy("rule_name")
        .agg(
            F.sum("passed_rows").alias("passed_rows"),
            F.sum("failed_rows").alias("failed_rows"),
        )
    )


def validate_and_route_rows(
    warehouse: Warehouse, silver_df: DataFrame, rules: Rules
) -> None:
    """Route each streamed silver row to the accepted table or, with its failed rules, to quarantine.

    One stream writes both tables and a retried batch overwrites its partition in each, so a row is
    in exactly one of them even if the course catalog changed between attempts. The input must have
    the column added by `with_missing_cell_names`, which is used to repair quarantined rows later.
    """
    null_failed_before = F.lit(None).cast("string").alias(FAILED_BEFORE)
    stream_df = silver_df.select(
        *SILVER_COLUMNS, *ROW_KEY, null_failed_before, MISSING_CELLS
    )
    warehouse.declare(ACCEPTED, stream_df.drop(MISSING_CELLS).schema)
    warehouse.declare(QUARANTINE, stream_df.withColumn(FAILED_RULES, F.lit("")).schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Scanning the batch for each table is cheaper than caching its wide rows.
        checked_df = with_failed_rules(batch_df, rules)
        valid_df = checked_df.filter(passes_all_rules()).drop(
            MISSING_CELLS, FAILED_RULES
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: warehouse.append_batch(ACCEPTED, valid_df, batch_id),
            lambda: warehouse.append_batch(
                QUARANTINE, checked_df.filter(~passes_all_rules()), batch_id
            ),
        )

    for_each_batch(warehouse, ACCEPTED, stream_df, write_batch)


def read_gate_decisions(warehouse: Warehouse) -> DataFrame:
    """Return every row processed by the quality gate, with its destination and failed rules."""
    accepted_df = warehouse.read(ACCEPTED).withColumns(
        {"destination": F.lit("accepted"), FAILED_RULES: F.lit("")}
    )
    quarantined_df = warehouse.read(QUARANTINE).withColumn(
        "destination", F.lit("quarantine")
    )
    decisions_df = accepted_df.unionByName(quarantined_df.drop(MISSING_CELLS))
    return decisions_df.select(
        *ROW_KEY, "Course_ID", "Total", "destination", FAILED_RULES
    )
