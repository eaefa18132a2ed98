"""Referential integrity checks and repairs using the course catalog and academic calendar."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import parse_count
from rollbook.functions.logic import any_null
from rollbook.functions.paths import DATE_STAMP_PATTERN, parse_filename_date
from rollbook.functions.periods import CENTURY, REPORTING_YEARS, YearWindow
from rollbook.layout import NO_YEAR, PATH_COLUMN, ROW_KEY, UNKNOWN
from rollbook.operators.expectations import known_courses, known_terms
from rollbook.operators.joins import lookup_join, with_match_flag
from rollbook.operators.layers import with_file_metadata

# Maps each repairable report column to the catalog column that supplies its value.
CATALOG_COLUMN_MAP = {"Course_Name": "listed_name", "Course_Department": "unit_name"}


def find_unknown_courses(bronze: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return reported course IDs missing from the catalog, with row and enrollment totals."""
    reported = bronze.select("Course_ID", PATH_COLUMN, "Total")
    unmatched = with_match_flag(reported, known_courses(catalog), "is_listed").filter(
        "NOT is_listed"
    )
    file_totals = unmatched.groupBy("Course_ID", PATH_COLUMN).agg(
        F.count("*").alias("rows"),
        F.sum(parse_count(F.col("Total"))).alias("enrollments"),
    )
    return (
        with_file_metadata(file_totals)
        .groupBy("Course_ID")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("file_count"),
            F.zeroifnull(F.sum("enrollments")).alias("total_enrollments"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def find_unknown_terms(files: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return files with data rows whose year and term are not in the calendar, with the reason."""
    loaded_files = files.filter(F.col("silver_rows") > 0).fillna({"year": NO_YEAR})
    reason = (
        F.when(F.col("year") == NO_YEAR, "no_year")
        .when(F.col("term") == UNKNOWN, "no_term")
        .otherwise("not_in_calendar")
    )
    return lookup_join(
        loaded_files, known_terms(calendar), ["year", "term"], "anti"
    ).select(
        PATH_COLUMN,
        "year",
        "term",
        reason.alias("reason"),
        F.col("silver_rows").alias("row_count"),
        "total_enrollments",
    )


def find_missing_terms(
    files: DataFrame, calendar: DataFrame, window: YearWindow = REPORTING_YEARS
) -> DataFrame:
    """Return each school's terms in `window` with no data, so gaps are not mistaken for declines.

    `unknown_term_files` counts that year's files without a term, which may be the missing report.
    """
    file_counts = files.groupBy("folder", "year", "term").agg(
        F.count_if(F.col("silver_rows") > 0).alias("files")
    )
    # The list is bounded: at most three terms for each of the 200 years a file name can encode.
    schools = file_counts.groupBy("folder").agg(
        F.collect_list(F.struct("year", "term", "files")).alias("delivered")
    )
    school_years = schools.withColumn("year", F.explode(F.lit(list(window.years))))
    expected_terms = lookup_join(
        school_years, known_terms(calendar).distinct(), ["year"]
    )

    def get_file_count(term: Column) -> Column:
        year = F.col("year")
        matches = F.filter(
            "delivered", lambda entry: (entry.year == year) & (entry.term == term)
        )
        return F.zeroifnull(F.get(matches, 0).files)

    return expected_terms.filter(get_file_count(F.col("term")) == 0).select(
        "folder",
        "year",
        "term",
        get_file_count(F.lit(UNKNOWN)).alias("unknown_term_files"),
    )


def resolve_stamped_terms(files: DataFrame, calendar: DataFrame) -> DataFrame:
    """Look up the calendar term for each file whose name has a date stamp but no term."""
    filename = F.col("filename")
    stamped_files = files.filter(
        (F.col("term") == UNKNOWN) & filename.rlike(DATE_STAMP_PATTERN)
    )

    # Explode terms into days to allow an equi-join. Dates are clamped to a single century.
    start_date = F.greatest("starts_on", F.lit(date(CENTURY, 1, 1)))
    end_date = F.least("ends_on", F.lit(date(CENTURY + 99, 12, 31)))
    term = F.struct(
        "term_id",
        F.col("term_year").alias("resolved_year"),
        F.col("term_name").alias("resolved_term"),
    )
    term_by_date = (
        calendar.filter(start_date <= end_date)
        .withColumn("stamp_date", F.explode(F.sequence(start_date, end_date)))
        .groupBy("stamp_date")
        .agg(F.min(term).alias("covering"))
    )
    return (
        stamped_files.withColumn("stamp_date", parse_filename_date(filename))
        .join(F.broadcast(term_by_date), "stamp_date", "left")
        .select(PATH_COLUMN, "stamp_date", "covering.*")
    )


def with_catalog_descriptions(
    df: DataFrame, catalog: DataFrame, units: DataFrame
) -> DataFrame:
    """Add the catalog's course name and department to each row, or nulls if there is no match."""
    course_lookup = catalog.select(
        F.col("course_id").alias("Course_ID"),
        F.col("course_name").alias("listed_name"),
        "unit_id",
    )
    enriched = lookup_join(df, course_lookup, ["Course_ID"], "left")
    return lookup_join(
        enriched, units.select("unit_id", "unit_name"), ["unit_id"], "left"
    )


def repair_descriptions(
    bronze: DataFrame, catalog: DataFrame, units: DataFrame
) -> DataFrame:
    """Return rows missing a course name or department, filled from the catalog where possible."""
    incomplete = (
        bronze.filter(any_null(CATALOG_COLUMN_MAP))
        .select(*ROW_KEY, "Course_ID", *CATALOG_COLUMN_MAP)
        .distinct()
    )
    enriched = with_catalog_descriptions(incomplete, catalog, units)
    fill_flags = (
        F.isnull(target) & F.isnotnull(source)
        for target, source in CATALOG_COLUMN_MAP.items()
    )
    return enriched.select(
        *ROW_KEY,
        "Course_ID",
        *(
            F.coalesce(target, source).alias(target)
            for target, source in CATALOG_COLUMN_MAP.items()
        ),
        sum(was_filled.cast("int") for was_filled in fill_flags).alias("cells_filled"),
    ).withColumn("is_repaired", ~any_null(CATALOG_COLUMN_MAP))
