"""Row-level quality checks on silver that identify the source file and sheet row to correct.

A retried extraction produces duplicate rows. The checks report each sheet row once, and filter
before deduplicating so that only suspect rows are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.layout import (
    COUNT_COLUMNS,
    VIOLATION_FLAG,
    PATH_COLUMN,
    ROW_KEY,
    SECTION_KEY,
    STUDENT_CATEGORIES,
)
from rollbook.operators.expectations import VALID_COUNT_RANGE
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import top_per_group
from rollbook.operators.quantiles import histogram, with_quantiles


def find_out_of_range_counts(
    silver: DataFrame, valid_range: tuple[int, int] = VALID_COUNT_RANGE
) -> DataFrame:
    """Return one row for each count outside the valid range."""
    return (
        silver.unpivot(
            [*ROW_KEY, "Course_ID"], list(COUNT_COLUMNS), "column_name", "count_value"
        )
        .filter(~F.col("count_value").between(*valid_range))
        .select(*ROW_KEY, "column_name", "Course_ID", "count_value")
        .distinct()
    )


def find_total_mismatches(silver: DataFrame) -> DataFrame:
    """Return rows whose Total differs from the sum of their student categories."""
    category_sum = sum(
        F.col(category).cast("bigint") for category in STUDENT_CATEGORIES
    )
    return (
        silver.withColumn("category_sum", category_sum)
        .withColumn("difference", F.col("Total") - F.col("category_sum"))
        .filter(F.col("difference") != 0)
        .select(
            *ROW_KEY, "Course_ID", "Total", "category_sum", "difference", VIOLATION_FLAG
        )
        .distinct()
    )


def repeated_sections(silver: DataFrame) -> DataFrame:
    """Return sections duplicated within a file, with the enrollment beyond the first occurrence.

    Most sections are unique. Prefiltering on key hash counts, which are cheap to shuffle, leaves
    only a few candidate rows for the exact comparison.
    """
    key_columns = (PATH_COLUMN, *SECTION_KEY)
    hashed = silver.withColumn("section_hash", F.xxhash64(*key_columns))
    duplicate_hashes = (
        hashed.groupBy("section_hash").count().filter("count > 1").drop("count")
    )
    candidates = lookup_join(
        hashed.select(
            "section_hash", *key_columns, "Instructor_Full_Name", "sheet_row", "Total"
        ),
        duplicate_hashes,
        ["section_hash"],
        "semi",
    )
    row_counts = candidates.groupBy(
        *key_columns, "Instructor_Full_Name", "sheet_row", "Total"
    ).count()
    by_instructor = row_counts.groupBy(*key_columns, "Instructor_Full_Name").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("sheet_rows"),
        F.sum(F.col("Total") * F.col("count")).alias("listed_total"),
        F.min("sheet_row").alias("first_row"),
        F.min_by("Total", "sheet_row").alias("first_total"),
    )
    return (
        by_instructor.groupBy(*key_columns)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("sheet_rows").alias("sheet_rows"),
            F.count("*").alias("instructors"),
            (F.sum("listed_total") - F.min_by("first_total", "first_row")).alias(
                "excess_total"
            ),
        )
        .filter(F.col("row_count") > 1)
    )


def find_size_outliers(
    silver: DataFrame, min_sections: int = 8, mad_threshold: float = 6
) -> DataFrame:
    """Return rows whose Total is more than `mad_threshold` MADs from their course's median.

    The median absolute deviation (MAD) is robust to outliers and is given a minimum of 1. Both
    medians are computed from the course's histogram of section sizes.
    """
    sections = silver.select(*ROW_KEY, "Course_ID", "Total")
    group_keys = ["Course_ID"]
    size_histogram = histogram(sections.distinct(), group_keys, "Total")
    deviations = with_quantiles(
        size_histogram, group_keys, "Total", {"median_total": 0.5}
    ).withColumn("distance", F.abs(F.col("Total") - F.col("median_total")))
    outlier_sizes = (
        with_quantiles(deviations, group_keys, "distance", {"median_deviation": 0.5})
        .filter(F.col("group_size") >= min_sections)
        .filter(
            F.col("distance")
            > mad_threshold * F.greatest("median_deviation", F.lit(1.0))
        )
        .select("Course_ID", "Total", "median_total", "median_deviation")
    )
    outliers = lookup_join(sections, outlier_sizes, ["Course_ID", "Total"])
    return outliers.select(*ROW_KEY, *outlier_sizes.columns).distinct()


def review_sample(silver: DataFrame, per_year: int = 25, seed: int = 0) -> DataFrame:
    """Return a uniform sample of incomplete rows, stratified by year.

    Rows are ranked by a seeded hash of their file and row number, so the sample does not depend
    on input order or partitioning.
    """
    population = (
        silver.filter(VIOLATION_FLAG).select("year", *ROW_KEY, "Course_ID").distinct()
    )
    row_hash = F.xxhash64(F.lit(seed), *ROW_KEY)
    sampled_rows = top_per_group(
        population, ["year"], [row_hash, *ROW_KEY], per_year, "sample_no"
    )
    stratum_sizes = population.groupBy("year").agg(F.count("*").alias("stratum_rows"))
    # Safe to broadcast: file names can encode at most 200 distinct years.
    sample = sampled_rows.join(F.broadcast(stratum_sizes), "year")
    return sample.select("year", "sample_no", *ROW_KEY, "Course_ID", "stratum_rows")
