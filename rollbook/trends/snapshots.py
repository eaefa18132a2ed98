"""Reports on how totals change when schools submit multiple snapshots of the same term."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import safe_divide
from rollbook.functions.periods import REPORTING_YEARS, YearWindow, has_period
from rollbook.layout import PATH_COLUMN, ROW_KEY, SECTION_KEY, SERIES_KEY
from rollbook.operators.files import LANDING_ORDER, silver_total, get_snapshots
from rollbook.operators.joins import lookup_join
from rollbook.operators.layers import cast_and_fill_cells, to_bronze, with_file_metadata
from rollbook.operators.ordering import with_lag


def snapshot_totals(
    sheet_rows: DataFrame, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Sum each term's enrollments across all snapshots and across the latest snapshots only.

    Both totals are computed per file, so the latest file can be picked without a join to its rows.
    """
    file_totals = (
        with_file_metadata(sheet_rows)
        .filter(window.covers() & has_period())
        .groupBy(*ROW_KEY, "landed_at", silver_total().alias("Total"))
        .count()
        .groupBy(PATH_COLUMN)
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.sum(F.col("Total") * F.col("count")).alias("with_repeats"),
            F.sum("Total").alias("each_row_once"),
        )
        .filter(F.isnotnull("each_row_once"))
    )
    return (
        with_file_metadata(file_totals)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("files"),
            F.sum("with_repeats").alias("with_repeats"),
            F.max_by("each_row_once", F.struct(*LANDING_ORDER)).alias("latest"),
        )
        .groupBy("year", "term")
        .agg(
            F.sum("files").alias("snapshot_files"),
            F.count("*").alias("series_count"),
            F.sum("with_repeats").alias("all_enrollments"),
            F.sum("latest").alias("current_enrollments"),
        )
    )


def section_changes(sheet_rows: DataFrame) -> DataFrame:
    """Return sections added, removed or resized between consecutive snapshots of a school's term.

    Each row is tagged with the one or two snapshot pairs that its file belongs to. One aggregation
    then yields each section's size in both snapshots, avoiding a row-level self-join.
    """
    files = get_snapshots(sheet_rows).select(*SERIES_KEY, *LANDING_ORDER)
    snapshot_pairs = (
        with_lag(files, SERIES_KEY, LANDING_ORDER, PATH_COLUMN, "previous_path")
        .filter(F.isnotnull("previous_path"))
        .select(F.col(PATH_COLUMN).alias("later_path"), "previous_path")
        .withColumn(PATH_COLUMN, F.explode(F.array("later_path", "previous_path")))
    )
    sections = cast_and_fill_cells(to_bronze(sheet_rows)).select(
        *ROW_KEY, *SECTION_KEY, "Total"
    )

    def sum_enrollments(path_column: str) -> Column:
        return F.sum(F.when(F.col(PATH_COLUMN) == F.col(path_column), F.col("Total")))

    before = F.col("total_before")
    after = F.col("total_after")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        lookup_join(sections, snapshot_pairs, [PATH_COLUMN])
        .distinct()
        .groupBy("later_path", "previous_path", *SECTION_KEY)
        .agg(
            sum_enrollments("previous_path").alias("total_before"),
            sum_enrollments("later_path").alias("total_after"),
        )
        .filter(~before.eqNullSafe(after))
        .select(
            F.col("later_path").alias(PATH_COLUMN),
            *SECTION_KEY,
            "previous_path",
            change_type.alias("change_type"),
            before,
            after,
        )
    )


def yearly_restatements(
    bronze: DataFrame, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Return each year's gold total as of the end of every month in which its reports landed."""
    month = F.trunc(F.col("landed_at").cast("date"), "month").alias("landing_month")
    file_totals = (
        cast_and_fill_cells(bronze)
        .groupBy(PATH_COLUMN, month)
        .agg(F.sum("Total").alias("enrollments"))
    )
    added_sum = F.sum("added_enrollments")
    year_partition = Window.partitionBy("year")
    return (
        with_file_metadata(file_totals)
        .filter(window.covers())
        .groupBy("year", "landing_month")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("enrollments").alias("added_enrollments"),
        )
        .withColumn(
            "total_enrollments", added_sum.over(year_partition.orderBy("landing_month"))
        )
        .withColumn(
            "share_of_final",
            safe_divide(F.col("total_enrollments"), added_sum.over(year_partition)),
        )
    )
