"""Entity resolution reports over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.periods import REPORTING_YEARS, YearWindow
from rollbook.identity import courses, instructors, units
from rollbook.sources.reports import read_silver
from rollbook.sources.tables import ACADEMIC_UNITS, COURSE_CATALOG


def course_identity_groups(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Group the ids of each renumbered or renamed course and sum their enrollments."""
    return courses.group_course_ids(read_silver(spark, data_dir), window)


def course_successor_totals(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Return each catalog course with its final successor and their enrollment totals."""
    catalog = COURSE_CATALOG.read(spark, data_dir)
    return courses.compute_successor_totals(
        read_silver(spark, data_dir, window), catalog
    )


def unit_hierarchy_rollup(
    spark: SparkSession, data_dir: str, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Roll up yearly enrollments by department and by parent division and faculty."""
    return units.roll_up_enrollments(
        read_silver(spark, data_dir, window), ACADEMIC_UNITS.read(spark, data_dir)
    )


def instructor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for near-duplicates of a more frequent name at the same school."""
    return instructors.find_name_variants(read_silver(spark, data_dir))


def instructor_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve instructor ids across spellings, teams, schools and years, disambiguating shared names."""
    return instructors.resolve_identities(read_silver(spark, data_dir))
