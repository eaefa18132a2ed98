"""Approximate and model-based reports over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.estimates import clusters, departments, forecast, sketches
from rollbook.functions.periods import REPORTING_YEARS, YearWindow
from rollbook.sources.reports import read_current, read_silver
from rollbook.sources.warehouse import Table, Warehouse

YEARLY_SKETCHES = Table(
    "distinct_sketches_by_year",
    "Sketches of each year's course ids and instructors, to be combined for any window of years",
)


def approx_distinct_by_year(
    spark: SparkSession,
    data_dir: str,
    window: YearWindow = REPORTING_YEARS,
    target: str | None = None,
) -> DataFrame:
    """Estimate distinct course and instructor counts from sketches persisted for all years."""
    yearly_sketches = sketches.build_yearly_sketches(read_silver(spark, data_dir))
    stored_sketches = Warehouse(spark, target).replace(YEARLY_SKETCHES, yearly_sketches)
    return sketches.estimate_distinct_counts(stored_sketches, window)


def approx_section_size_quantiles(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Estimate percentiles of the reported section size for each year."""
    return sketches.estimate_size_percentiles(read_silver(spark, data_dir, window))


def approx_heavy_courses(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Return the course ids that account for at least 0.5% of all enrollments."""
    return sketches.find_heavy_hitter_courses(read_silver(spark, data_dir, window))


def term_enrollment_forecast(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Forecast enrollment for the window's last year from its earlier years, alongside actuals."""
    sections = read_current(spark, data_dir, ["Course_ID", "Total"], window)
    return forecast.forecast_terms(sections, window.last)


def course_mix_clusters(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Compute each course's mix of student categories and assign it to one of four clusters."""
    return clusters.cluster_courses_by_mix(read_silver(spark, data_dir, window))


def department_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest departments for courses that lack one and for courses held out of training."""
    return departments.suggest_departments(read_silver(spark, data_dir))
