"""Department reports. Each expects silver rows already filtered to the reporting years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.logic import safe_divide
from rollbook.functions.periods import previous_year_value
from rollbook.layout import STUDENT_CATEGORIES
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import with_exclusive_prefix_sum
from rollbook.operators.quantiles import FREQUENCY, histogram, with_quantiles
from rollbook.sources.folders import materialize

DEPARTMENT = "Course_Department"


def dashboard_cube(silver: DataFrame) -> DataFrame:
    """Cube row, course and enrollment counts by year, term and department; null means 'all'."""
    dimensions = ("year", "term", DEPARTMENT)
    measures = {
        "row_count": F.count("*"),
        "total_ugrad_enrollments": F.sum("UGrad"),
        "withdraw_count": F.sum("Withdraw"),
        "total_enrollments": F.sum("Total"),
    }
    # Pre-aggregate by course, since the cube expands each input row into eight grouping sets.
    courses = silver.groupBy(*dimensions, "Course_ID").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    row_count, *sums = (F.sum(name).alias(name) for name in measures)
    course_count = F.count_distinct("Course_ID").alias("course_ids")
    return courses.cube(*dimensions).agg(row_count, course_count, *sums)


def yearly_growth(silver: DataFrame) -> DataFrame:
    """Compute each department's yearly enrollments, growth, share and three-year moving average."""
    total = F.col("total_enrollments")
    previous = F.col("previous_enrollments")
    department_totals = silver.groupBy(DEPARTMENT, "year").agg(
        F.sum("Total").alias("total_enrollments")
    )
    year_totals = department_totals.groupBy("year").agg(
        F.sum(total).alias("year_total")
    )
    three_year_window = (
        Window.partitionBy(DEPARTMENT).orderBy("year").rangeBetween(-2, 0)
    )
    # Safe to broadcast: file names yield at most 200 distinct years.
    return (
        department_totals.join(F.broadcast(year_totals), "year")
        .withColumn("previous_enrollments", previous_year_value(total, DEPARTMENT))
        .select(
            DEPARTMENT,
            "year",
            total,
            previous,
            safe_divide(total - previous, previous).alias("growth"),
            safe_divide(total, F.col("year_total")).alias("year_share"),
            F.avg(total).over(three_year_window).alias("three_year_mean"),
        )
    )


def student_mix(silver: DataFrame) -> DataFrame:
    """Return enrollments and share for each of the six student categories, per department and year."""
    return (
        silver.groupBy(DEPARTMENT, "year")
        .agg(*(F.sum(category).alias(category) for category in STUDENT_CATEGORIES))
        .withColumn("students", sum(map(F.col, STUDENT_CATEGORIES)))
        .unpivot(
            [DEPARTMENT, "year", "students"],
            STUDENT_CATEGORIES,
            "category",
            "enrollments",
        )
        .withColumn("share", safe_divide(F.col("enrollments"), F.col("students")))
        .drop("students")
    )


def withdrawal_rates(silver: DataFrame, min_students: int = 100) -> DataFrame:
    """Return each course's withdrawal rate, its department's rate and its rank in the department.

    Only courses with at least `min_students` are reported. Total excludes withdrawals, so a course's
    student count is Total plus Withdraw. Rows with a negative count are corrections and are excluded.
    """
    rate = F.col("withdrawal_rate")
    courses = materialize(
        silver.filter((F.col("Withdraw") >= 0) & (F.col("Total") >= 0))
        .groupBy(DEPARTMENT, "Course_ID")
        .agg(
            F.sum("Withdraw").alias("withdraw_count"),
            (F.sum("Total") + F.sum("Withdraw")).alias("students"),
        )
        .withColumn(
            "withdrawal_rate", safe_divide(F.col("withdraw_count"), F.col("students"))
        )
    )
    department_rates = courses.groupBy(DEPARTMENT).agg(
        safe_divide(F.sum("withdraw_count"), F.sum("students")).alias("department_rate")
    )
    eligible_courses = courses.filter(
        (F.col("students") >= min_students) & rate.isNotNull()
    )
    rate_counts = eligible_courses.groupBy(DEPARTMENT, rate).count()
    ranks = with_exclusive_prefix_sum(
        rate_counts, [DEPARTMENT], [rate.desc()], F.col("count"), "higher"
    )
    enriched = lookup_join(eligible_courses, department_rates, [DEPARTMENT])
    return lookup_join(enriched, ranks, [DEPARTMENT, "withdrawal_rate"]).select(
        *courses.columns,
        "department_rate",
        (F.col("higher") + 1).cast("int").alias("department_rank"),
    )


def section_sizes(
    sections: DataFrame, small_threshold: int = 10, large_threshold: int = 100
) -> DataFrame:
    """Compute class size statistics per department and year, for sections with positive enrollment."""
    group_keys = [DEPARTMENT, "year"]
    size = F.col("Total")
    frequency = F.col(FREQUENCY)
    size_histogram = histogram(sections.filter(size > 0), group_keys, "Total")
    return (
        with_quantiles(
            size_histogram, group_keys, "Total", {"median_size": 0.5, "p90_size": 0.9}
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(frequency).alias("sections"),
            F.sum(F.when(size < small_threshold, frequency).otherwise(0)).alias(
                "small_sections"
            ),
            F.sum(F.when(size >= large_threshold, frequency).otherwise(0)).alias(
                "large_sections"
            ),
            (F.sum(size * frequency) / F.sum(frequency)).alias("mean_size"),
            F.max("median_size").alias("median_size"),
            F.max("p90_size").alias("p90_size"),
        )
    )
