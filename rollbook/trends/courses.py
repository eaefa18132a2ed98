"""Year-over-year course reports.

Rows are pre-aggregated by course and period, so a window partitioned by course holds one row per
period regardless of how many sections the course has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.cells import parse_count
from rollbook.functions.logic import safe_divide
from rollbook.functions.periods import (
    REPORTING_YEARS,
    YearWindow,
    has_period,
    period_index,
    previous_year_value,
)
from rollbook.layout import (
    CELL_COLUMNS,
    COURSE_KEY,
    GRID_COLUMNS,
    NO_YEAR,
    SERIES_KEY,
    STUDENT_CATEGORIES,
)
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import top_per_group
from rollbook.plans.gold import course_ranking_order
from rollbook.sources.folders import materialize


def year_matrix(silver: DataFrame, window: YearWindow = REPORTING_YEARS) -> DataFrame:
    """Pivot enrollments to one row per course and one column per year; null means not offered."""
    year_columns = {
        f"y{year}": F.when(F.col("year") == year, F.col("Total"))
        for year in window.years
    }
    return (
        silver.filter(window.covers())
        .groupBy(*COURSE_KEY)
        .agg(
            *(F.sum(total).alias(name) for name, total in year_columns.items()),
            F.sum("Total").alias("total_enrollments"),
        )
        .withColumn(
            "years_offered", sum(F.isnotnull(name).cast("int") for name in year_columns)
        )
    )


def top_courses_by_term(silver: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each school's largest courses per term, with their rank in that term a year earlier.

    The previous rank is the count of courses that sorted at or above the given course. Only the
    `top_n` courses are compared with a term's courses, which avoids ranking any term in full.
    """
    courses = materialize(
        silver.groupBy(*SERIES_KEY, *COURSE_KEY).agg(
            F.sum("Total").alias("total_enrollments")
        )
    )
    sort_key = F.struct((-F.col("total_enrollments")).alias("smaller"), *COURSE_KEY)
    previous_year = courses.select(
        "folder",
        (F.col("year") + 1).alias("year"),
        "term",
        *COURSE_KEY,
        sort_key.alias("standing"),
    )
    top_courses = materialize(
        top_per_group(courses, SERIES_KEY, course_ranking_order(), top_n)
    )
    matched = lookup_join(previous_year, top_courses, [*SERIES_KEY, *COURSE_KEY])
    previous_sort_keys = previous_year.select(
        *SERIES_KEY, F.col("standing").alias("rival")
    )
    previous_ranks = (
        lookup_join(
            previous_sort_keys,
            matched.select(*SERIES_KEY, "position", "standing"),
            SERIES_KEY,
        )
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*SERIES_KEY, "position")
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return top_courses.join(previous_ranks, [*SERIES_KEY, "position"], "left")


def biggest_movers(sections: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's course ids with the largest year-over-year enrollment gains and losses."""
    total = F.col("total_enrollments")
    difference = F.col("difference")
    changes = (
        _yearly_totals(sections)
        .withColumn("previous_enrollments", previous_year_value(total, "Course_ID"))
        .withColumn("difference", total - F.col("previous_enrollments"))
        .filter(difference != 0)
        .withColumn("direction", F.when(difference > 0, "rising").otherwise("falling"))
    )
    sort_order = [F.abs(difference).desc(), "Course_ID"]
    return top_per_group(changes, ["year", "direction"], sort_order, top_n).select(
        "year",
        "direction",
        "position",
        "Course_ID",
        "previous_enrollments",
        total,
        difference,
    )


def trend_lines(
    sections: DataFrame, projected_year: int, min_points: int = 3
) -> DataFrame:
    """Fit a least-squares line to each course id's yearly totals and evaluate it at `projected_year`.

    The sums are exact decimals, so a constant series has a slope of exactly 0 and a null R-squared.
    """
    x = (F.col("year") - projected_year).cast("decimal(5, 0)")
    y = F.col("total_enrollments").cast("decimal(18, 0)")
    n = F.count("*").cast("int")
    scaled_var_x = (n * F.sum(x * x) - F.sum(x) * F.sum(x)).cast("double")
    scaled_var_y = (n * F.sum(y * y) - F.sum(y) * F.sum(y)).cast("double")
    scaled_cov = (n * F.sum(x * y) - F.sum(x) * F.sum(y)).cast("double")
    intercept_numerator = (F.sum(y) * F.sum(x * x) - F.sum(x) * F.sum(x * y)).cast(
        "double"
    )
    return (
        _yearly_totals(sections)
        .groupBy("Course_ID")
        .agg(
            n.alias("points"),
            safe_divide(scaled_cov, scaled_var_x).alias("slope"),
            safe_divide(intercept_numerator, scaled_var_x).alias(
                f"projected_{projected_year}"
            ),
            safe_divide(scaled_cov * scaled_cov, scaled_var_x * scaled_var_y).alias(
                "r_squared"
            ),
        )
        .filter(F.col("points") >= min_points)
    )


def turnover(silver: DataFrame, window: YearWindow = REPORTING_YEARS) -> DataFrame:
    """Count the course ids that each school introduced, continued, revived and dropped each year.

    Years before the window are not reported, but still count toward a course's history.
    """
    last_offered = F.lag("year").over(
        Window.partitionBy("folder", "Course_ID").orderBy("year")
    )
    gap = F.col("gap")
    return (
        silver.filter((F.col("year") != NO_YEAR) & (F.col("year") <= window.last))
        .select("folder", "Course_ID", "year")
        .distinct()
        .withColumn("gap", F.col("year") - last_offered)
        .groupBy("folder", "year")
        .agg(
            F.count("*").alias("offered"),
            F.count_if(gap.isNull()).alias("introduced"),
            F.count_if(gap == 1).alias("continued"),
            F.count_if(gap > 1).alias("revived"),
        )
        .withColumn(
            "offered_before",
            F.zeroifnull(previous_year_value(F.col("offered"), "folder")),
        )
        .withColumn("dropped", F.col("offered_before") - F.col("continued"))
        .drop("offered_before")
        .filter(window.covers())
    )


def description_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each course id's title, name and department.

    Each term uses its most frequent description, so an isolated typo does not create a version.
    """
    _, *description_columns = COURSE_KEY
    most_frequent = F.min_by("description", F.struct(-F.col("count"), "description"))
    history_window = Window.partitionBy("Course_ID").orderBy(period_index())
    return (
        silver.filter(has_period())
        .groupBy(*COURSE_KEY, "year", "term")
        .count()
        .withColumn("description", F.struct(*description_columns))
        .groupBy("Course_ID", "year", "term")
        .agg(most_frequent.alias("description"))
        .withColumn("before", F.lag("description").over(history_window))
        .filter(~F.equal_null("before", "description"))
        .select(
            "Course_ID",
            F.row_number().over(history_window).alias("version_no"),
            "description.*",
            F.col("year").alias("from_year"),
            F.col("term").alias("from_term"),
            F.lead("year").over(history_window).alias("until_year"),
            F.lead("term").over(history_window).alias("until_term"),
        )
    )


def known_student_count() -> Column:
    """Return a sheet row's Total, falling back to the sum of its categories; null if unknown.

    Silver fills missing or unparseable counts with 0, which would falsely indicate low enrollment.
    Negative counts are treated as unknown for the same reason.
    """

    def parse_non_negative(name: str) -> Column:
        value = parse_count(F.col(GRID_COLUMNS[CELL_COLUMNS.index(name)])).cast(
            "bigint"
        )
        return F.when(value >= 0, value)

    return F.coalesce(
        parse_non_negative("Total"), sum(map(parse_non_negative, STUDENT_CATEGORIES))
    )


def find_low_enrollment_streaks(
    sections: DataFrame, threshold: int = 5, min_offerings: int = 3
) -> DataFrame:
    """Find consecutive offerings of a school's course with enrollment below `threshold`.

    Terms in which the course was not offered do not break a streak, nor do terms below the
    threshold that have a section with null `students`. A streak is ongoing if no later term has
    reached the threshold.
    """
    course_key = ("folder", "Course_ID")
    period = period_index()
    is_low_enrollment = F.col("enrollments") < threshold
    latest_first = Window.partitionBy(*course_key).orderBy(period.desc())
    return (
        sections.groupBy(*course_key, "year", "term")
        .agg(
            F.sum("students").alias("enrollments"),
            F.every(F.isnotnull("students")).alias("known"),
        )
        .filter(F.col("known") | ~is_low_enrollment)
        .withColumn(
            "larger_terms_since", F.count_if(~is_low_enrollment).over(latest_first)
        )
        .filter(is_low_enrollment)
        .groupBy(*course_key, "larger_terms_since")
        .agg(
            F.min("year").alias("first_year"),
            F.min_by("term", period).alias("first_term"),
            F.max("year").alias("last_year"),
            F.max_by("term", period).alias("last_term"),
            F.count("*").alias("offerings"),
            F.sum("enrollments").alias("total_enrollments"),
        )
        .filter(F.col("offerings") >= min_offerings)
        .withColumn("is_ongoing", F.col("larger_terms_since") == 0)
        .drop("larger_terms_since")
    )


def _yearly_totals(sections: DataFrame) -> DataFrame:
    return sections.groupBy("Course_ID", "year").agg(
        F.sum("Total").alias("total_enrollments")
    )
