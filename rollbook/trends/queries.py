"""Entry points that run the trend reports on the input tables in a data folder.

Reports that should reconcile with gold aggregate all silver rows. Reports on class sizes and
changes use only each school's latest snapshot of a term, to avoid double-counting students.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.periods import REPORTING_YEARS, YearWindow
from rollbook.layout import SECTION_KEY
from rollbook.operators.files import get_latest_snapshot_rows
from rollbook.sources.reports import read_bronze, read_current, read_silver
from rollbook.sources.tables import SHEET_ROWS
from rollbook.sources.warehouse import Table, Warehouse
from rollbook.trends import courses, departments, instructors, snapshots

DASHBOARD = Table(
    "enrollment_cube", "Enrollments by year, term and department, with all subtotals"
)
COURSE_HISTORY = Table(
    "course_descriptor_history",
    "The versions of each course's title, name and department",
)


def enrollment_cube(
    spark: SparkSession,
    data_dir: str,
    window: YearWindow = REPORTING_YEARS,
    target: str | None = None,
) -> DataFrame:
    """Write the dashboard table: enrollments by year, term and department, with all subtotals."""
    cube = departments.dashboard_cube(read_silver(spark, data_dir, window))
    return Warehouse(spark, target).replace(DASHBOARD, cube)


def department_year_over_year(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Return the growth, share and three-year moving average of each department's enrollments."""
    return departments.yearly_growth(read_silver(spark, data_dir, window))


def student_mix_by_department(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Return each student category's enrollments and share, per department and year."""
    return departments.student_mix(read_silver(spark, data_dir, window))


def course_withdrawal_rates(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Return course and department withdrawal rates for courses with at least 100 students."""
    return departments.withdrawal_rates(read_silver(spark, data_dir, window))


def section_size_distribution(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Return the mean, median and 90th percentile of class size, per department and year."""
    sections = read_current(spark, data_dir, ["Course_Department", "Total"], window)
    return departments.section_sizes(sections)


def course_year_matrix(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Pivot enrollments to one row per course and one column per year."""
    return courses.year_matrix(read_silver(spark, data_dir), window)


def top_courses_each_term(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Return each school's five largest courses per term, with their rank a year earlier."""
    return courses.top_courses_by_term(read_silver(spark, data_dir, window))


def rising_and_falling_courses(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Return the ten courses that gained and the ten that lost the most enrollments each year."""
    return courses.biggest_movers(
        read_current(spark, data_dir, ["Course_ID", "Total"], window)
    )


def course_trend_lines(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Fit a linear trend to each course's yearly enrollments and project it one year ahead."""
    sections = read_current(spark, data_dir, ["Course_ID", "Total"], window)
    return courses.trend_lines(sections, projected_year=window.last + 1)


def course_turnover_by_year(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Count the courses that each school introduced, continued, revived and dropped each year."""
    return courses.turnover(read_silver(spark, data_dir), window)


def persistently_small_courses(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Find courses with fewer than five students in three or more consecutive offerings."""
    sheet_rows = SHEET_ROWS.read(spark, data_dir).withColumn(
        "students", courses.known_student_count()
    )
    return courses.find_low_enrollment_streaks(
        get_latest_snapshot_rows(sheet_rows, ["Course_ID", "students"], window)
    )


def course_descriptor_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table that tracks each course id's title, name and department."""
    history = courses.description_history(read_silver(spark, data_dir))
    return Warehouse(spark, target).replace(COURSE_HISTORY, history)


def instructor_teaching_load(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Count sections, courses and enrollments per instructor and year."""
    columns = [*SECTION_KEY, "Instructor_Full_Name", "Total"]
    return instructors.teaching_load(read_current(spark, data_dir, columns, window))


def latest_snapshot_totals(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Compare term totals from each school's latest snapshot with totals across all snapshots."""
    return snapshots.snapshot_totals(SHEET_ROWS.read(spark, data_dir), window)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sections added, removed or resized between consecutive snapshots of a school's term."""
    return snapshots.section_changes(SHEET_ROWS.read(spark, data_dir))


def yearly_total_restatements(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Return each year's running total by landing month, to show when it is safe to publish."""
    return snapshots.yearly_restatements(read_bronze(spark, data_dir), window)
