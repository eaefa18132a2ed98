"""Profiling of raw bronze cells: inferred types, null counts and lossy casts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import (
    CELL_TYPES,
    cell_type_rank,
    classify_count_loss,
    is_plain_count,
    parse_count,
)
from rollbook.layout import (
    AUDITED_COLUMNS,
    CELL_COLUMNS,
    COUNT_COLUMNS,
    VIOLATION_FLAG,
    NO_YEAR,
    PATH_COLUMN,
)
from rollbook.operators.layers import is_incomplete, with_file_metadata


def infer_column_types(bronze: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, per file."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.max(cell_type_rank(F.col(name))).alias("type_rank"),
            F.count_if(F.isnull(name)).alias("null_cells"),
        )
        for name in CELL_COLUMNS
    ]
    inferred_type = F.get(F.lit(list(CELL_TYPES)), "type_rank").alias("inferred_type")
    return (
        bronze.groupBy(PATH_COLUMN)
        .agg(F.array(*profiles).alias("profiles"))
        .select(PATH_COLUMN, F.inline_outer("profiles"))
        .select(PATH_COLUMN, "column_name", inferred_type, "null_cells")
    )


def lossy_counts(bronze: DataFrame) -> DataFrame:
    """Report raw count values that silver zeroes or truncates, and how often they go unflagged."""
    cells = (
        with_file_metadata(bronze)
        .withColumn(VIOLATION_FLAG, is_incomplete())
        .unpivot(VIOLATION_FLAG, list(COUNT_COLUMNS), "column_name", "raw_text")
    )
    # Aggregate first so that each distinct value is classified only once.
    value_counts = (
        cells.filter(~is_plain_count(F.col("raw_text")))
        .groupBy("column_name", "raw_text")
        .agg(
            F.count("*").alias("cell_count"),
            F.count_if(~F.col(VIOLATION_FLAG)).alias("unflagged_cells"),
        )
    )
    raw_text = F.col("raw_text")
    return value_counts.select(
        "column_name",
        "raw_text",
        classify_count_loss(raw_text).alias("loss"),
        F.zeroifnull(parse_count(raw_text)).alias("silver_value"),
        "cell_count",
        "unflagged_cells",
    ).filter(F.isnotnull("loss"))


def null_profile(bronze: DataFrame) -> DataFrame:
    """Count the rows and files with nulls for each year and audited column."""
    file_stats = bronze.groupBy(PATH_COLUMN).agg(
        F.count("*").alias("bronze_rows"),
        *(F.count_if(F.isnull(name)).alias(name) for name in CELL_COLUMNS),
    )
    # Year and term are derived from the path, so they are null in all rows of a file or in none.
    period_null_counts = {
        name: F.when(F.isnull(name), F.col("bronze_rows")).otherwise(0)
        for name in ("year", "term")
    }
    return (
        with_file_metadata(file_stats)
        .withColumns(
            {"file_year": F.coalesce("year", F.lit(NO_YEAR)), **period_null_counts}
        )
        .unpivot(
            ["file_year", "bronze_rows"], list(AUDITED_COLUMNS), "column_name", "nulls"
        )
        .groupBy(F.col("file_year").alias("year"), "column_name")
        .agg(
            F.sum("bronze_rows").alias("bronze_rows"),
            F.sum("nulls").alias("null_rows"),
            F.count_if(F.col("nulls") > 0).alias("files_affected"),
        )
        .withColumn("null_share", F.col("null_rows") / F.col("bronze_rows"))
    )
