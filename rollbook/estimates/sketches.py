"""Approximate aggregations using fixed-size sketches, built per partition and merged by Spark."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.periods import REPORTING_YEARS, YearWindow
from rollbook.layout import UNKNOWN

# 2 ** 14 registers give a standard error of 0.8 percent in at most 16 KB.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def build_yearly_sketches(silver: DataFrame) -> DataFrame:
    """Return each year's row count and HyperLogLog sketches of course ids and known instructors."""

    def build_sketch(text: Column) -> Column:
        # HLL sketches ignore empty strings, so add a prefix to count them like any other value.
        return F.hll_sketch_agg(F.concat(F.lit(":"), text), _HLL_LG_CONFIG_K)

    instructor = F.nullif(F.col("Instructor_Full_Name"), F.lit(UNKNOWN))
    return silver.groupBy("year").agg(
        F.count("*").alias("row_count"),
        build_sketch(F.col("Course_ID")).alias("course_ids"),
        build_sketch(instructor).alias("instructors"),
    )


def estimate_distinct_counts(
    sketches: DataFrame, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Estimate distinct courses and instructors per year and for the whole window (period 'all')."""
    window_sketches = sketches.filter(window.covers())
    estimates = [
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("course_ids")).alias("course_ids"),
        F.hll_sketch_estimate(F.hll_union_agg("instructors")).alias("instructors"),
    ]
    yearly_counts = window_sketches.groupBy(
        F.col("year").cast("string").alias("period")
    ).agg(*estimates)
    return yearly_counts.union(window_sketches.agg(F.lit("all"), *estimates))


def estimate_size_percentiles(
    silver: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate section size percentiles per year, using only rows with positive enrollment."""
    fractions = [percentile / 100 for percentile in percentiles]
    sizes = F.percentile_approx("Total", fractions, _PERCENTILE_ACCURACY)
    return (
        silver.filter(F.col("Total") > 0)
        .groupBy("year")
        .agg(F.count("*").alias("row_count"), sizes.alias("section_size"))
        .withColumn("percent", F.lit(list(percentiles)))
        .select("year", "row_count", F.inline(F.arrays_zip("percent", "section_size")))
        .select("year", "percent", "row_count", "section_size")
    )


def find_heavy_hitter_courses(
    silver: DataFrame, min_share: Decimal = Decimal("0.005")
) -> DataFrame:
    """Return the course ids that account for at least `min_share` of all positive enrollments.

    Spark has no weighted frequent-items sketch. Partial aggregation before the shuffle already
    reduces a hot key to one row per task, so these totals are exact.
    """
    course_totals = (
        silver.filter(F.col("Total") > 0)
        .groupBy("Course_ID")
        .agg(F.sum("Total").alias("estimated_enrollments"))
    )
    grand_total = course_totals.agg(F.sum("estimated_enrollments")).scalar()
    is_heavy_hitter = F.col("estimated_enrollments") >= F.col(
        "all_enrollments"
    ) * F.lit(min_share)
    return course_totals.withColumn("all_enrollments", grand_total).filter(
        is_heavy_hitter
    )
