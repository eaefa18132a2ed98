"""Tables maintained by stateful streaming aggregations, so earlier reports are never reprocessed.

Table names include their parameters. A different year window or top-N limit therefore builds its
own state from the first report instead of reusing the state of another query.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import any_null, safe_divide
from rollbook.functions.periods import REPORTING_YEARS, YearWindow
from rollbook.layout import COURSE_KEY, GRID_COLUMNS, PATH_COLUMN
from rollbook.operators.layers import is_data_row, with_file_metadata
from rollbook.operators.ordering import top_per_group
from rollbook.plans.gold import DEFAULT_GOLD, Gold, course_ranking_order
from rollbook.sources.folders import materialize
from rollbook.sources.warehouse import BATCH_ID, Table, Warehouse
from rollbook.streaming.sinks import for_each_batch, publish_totals

WEEKLY_QUALITY = Table(
    "live_quality_by_week", "Files, rows and incomplete rows per landing week"
)

_COURSE_YEAR_KEY = ["year", *COURSE_KEY]


def update_year_totals(
    warehouse: Warehouse, silver_df: DataFrame, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Incrementally update and return the metrics of the two yearly gold tables."""
    table = Table(
        f"live_year_totals_{window.first}_{window.last}",
        "Rows and enrollments per year, as of the last batch",
    )
    totals_df = (
        silver_df.filter(window.covers())
        .groupBy("year")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("UGrad").alias("total_ugrad_enrollments"),
            F.sum("Total").alias("total_enrollments"),
        )
    )
    publish_totals(warehouse, table, totals_df, "year")
    return warehouse.read(table)


def update_top_courses(
    warehouse: Warehouse, silver_df: DataFrame, gold: Gold = DEFAULT_GOLD
) -> DataFrame:
    """Incrementally update and return each year's top N courses by enrollment.

    The state store holds every course's total, but a micro-batch emits only the updated ones. These
    are ranked against the stored top N, so the cost scales with batch size rather than history.
    """
    table = Table(
        f"live_top_{gold.top}_courses_{gold.window.first}_{gold.window.last}",
        "The largest courses of each year, as of the last batch",
    )
    totals_df = (
        silver_df.filter(gold.window.covers())
        .groupBy(*_COURSE_YEAR_KEY)
        .agg(F.sum("Total").alias("total_enrollments"))
    )

    def rank_top_courses(courses_df: DataFrame, batch_id: int) -> DataFrame:
        ranked_df = top_per_group(
            courses_df, ["year"], course_ranking_order(), gold.top
        )
        # The result is small, and writing it as a single file makes the write atomic.
        return ranked_df.withColumn(
            BATCH_ID, F.lit(batch_id).cast("bigint")
        ).repartition(1)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        courses_df = (
            _get_ranking_candidates(warehouse, table, updates_df, batch_id - 1)
            if batch_id
            else updates_df
        )
        warehouse.overwrite(table, rank_top_courses(courses_df, batch_id))

    template_df = totals_df.withColumns(
        {"position": F.lit(0), BATCH_ID: F.lit(0).cast("bigint")}
    )
    warehouse.declare(table, template_df.schema)
    for_each_batch(warehouse, table, totals_df, write_batch, mode="update")
    return warehouse.read(table).select(
        "year", "position", *COURSE_KEY, "total_enrollments"
    )


def update_weekly_quality(warehouse: Warehouse, sheet_rows_df: DataFrame) -> DataFrame:
    """Incrementally update and return file, row and incomplete row counts per landing week.

    Streaming does not support distinct counts, so files are deduplicated per week and then counted.
    The state store retains those files, but a micro-batch touches only its own files and weeks.
    """
    rows_df = sheet_rows_df.withColumn(
        "week_start", F.trunc(F.col("landed_at").cast("date"), "week")
    )
    distinct_files_df = (
        rows_df.select("week_start", PATH_COLUMN).distinct().select("week_start")
    )
    row_flags_df = with_file_metadata(rows_df).select(
        "week_start",
        is_data_row().alias("is_data"),
        (is_data_row() & any_null((*GRID_COLUMNS, "year"))).alias("is_flagged"),
    )
    totals_df = (
        row_flags_df.unionByName(distinct_files_df, allowMissingColumns=True)
        .groupBy("week_start")
        .agg(
            F.count_if(F.isnull("is_data")).alias("file_count"),
            F.count("is_data").alias("raw_rows"),
            F.count_if("is_data").alias("silver_rows"),
            F.count_if("is_flagged").alias("flagged_rows"),
        )
        .withColumn(
            "flagged_share", safe_divide(F.col("flagged_rows"), F.col("silver_rows"))
        )
    )
    publish_totals(warehouse, WEEKLY_QUALITY, totals_df, "week_start")
    return warehouse.read(WEEKLY_QUALITY)


def _get_ranking_candidates(
    warehouse: Warehouse, table: Table, updates_df: DataFrame, previous_batch_id: int
) -> DataFrame:
    """Return the updated totals plus all unchanged totals that could rank in the top N.

    An unchanged course can enter the top N only if a ranked course's total decreases. The full
    state is read from the checkpoint only in that case, or if the previous ranking is missing.
    """
    updates_df = materialize(updates_df)
    previous_top_df = materialize(
        warehouse.read_batch(table, previous_batch_id).select(*updates_df.columns)
    )
    # Safe to broadcast: at most N rows for each of the 200 years that a file name can encode.
    previous_totals_df = F.broadcast(
        previous_top_df.withColumnRenamed("total_enrollments", "before")
    )
    decreased_df = updates_df.join(previous_totals_df, _COURSE_YEAR_KEY).filter(
        "total_enrollments < before"
    )
    if previous_top_df.isEmpty() or not decreased_df.isEmpty():
        candidates_df = warehouse.read_state(table, previous_batch_id).toDF(
            *updates_df.columns
        )
    else:
        candidates_df = previous_top_df
    return updates_df.unionByName(
        candidates_df.join(updates_df, _COURSE_YEAR_KEY, "anti")
    )
