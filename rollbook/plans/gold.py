"""The four gold tables. Aggregates include flagged and duplicate silver rows in the year window."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.periods import REPORTING_YEARS, YearWindow
from rollbook.layout import COUNT_COLUMNS, COURSE_KEY
from rollbook.sources.warehouse import Table

# Breakdown alias for each summed count column. Withdrawals are not labeled as enrollments.
BREAKDOWN_MEASURES = {
    count_col: (
        "Withdraw_count" if count_col == "Withdraw" else f"{count_col}_enrollments"
    )
    for count_col in COUNT_COLUMNS
}

# The top-N result passes through a single task and is broadcast, so it must stay small.
MAX_TOP_COURSES = 10_000


def course_ranking_order() -> list[Column | str]:
    """Return the sort order for course rankings; the course key breaks ties deterministically."""
    return [F.desc("total_enrollments"), *COURSE_KEY]


def filter_to_top_courses(df: DataFrame, top_courses: DataFrame) -> DataFrame:
    """Filter to the courses from `Gold.top_courses`, broadcasting them to avoid a shuffle."""
    return df.join(
        F.broadcast(top_courses.select(*COURSE_KEY)), list(COURSE_KEY), "semi"
    )


@dataclass(frozen=True)
class Gold:
    """Gold table definitions and aggregations for a given year window and top-N limit."""

    window: YearWindow = REPORTING_YEARS
    top: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.top <= MAX_TOP_COURSES:
            raise ValueError(
                f"the top list holds 1 to {MAX_TOP_COURSES} courses, not {self.top}"
            )

    @property
    def ugrad_table(self) -> Table:
        return self._table("total_ugrad", "Undergraduate enrollments per year")

    @property
    def enrollments_table(self) -> Table:
        return self._table(
            "total_enrollments", "Enrollments of all student categories per year"
        )

    @property
    def top_courses_table(self) -> Table:
        return self._table(f"top_{self.top}_courses", f"The {self.top} largest courses")

    @property
    def breakdown_table(self) -> Table:
        return self._table(
            f"top_{self.top}_courses_by_year",
            f"The {self.top} largest courses per year, term and student category",
        )

    @property
    def tables(self) -> tuple[Table, ...]:
        yearly_tables = (self.ugrad_table, self.enrollments_table)
        return (*yearly_tables, self.top_courses_table, self.breakdown_table)

    def ugrad_by_year(self, silver: DataFrame) -> DataFrame:
        return self._by_year(silver, F.sum("UGrad").alias("total_ugrad_enrollments"))

    def enrollments_by_year(self, silver: DataFrame) -> DataFrame:
        """Sum the reported `Total` per year, without recomputing it from the categories."""
        return self._by_year(silver, F.sum("Total").alias("total_enrollments"))

    def top_courses(self, silver: DataFrame) -> DataFrame:
        """Return the N largest courses. A new title, name or department makes a distinct course."""
        return (
            silver.filter(self.window.covers())
            .groupBy(*COURSE_KEY)
            .agg(F.sum("Total").alias("total_enrollments"))
            .orderBy(*course_ranking_order())
            .limit(self.top)
        )

    def breakdown(self, silver: DataFrame, top_courses: DataFrame) -> DataFrame:
        """Sum all eight count columns for each top course by year and term."""
        return (
            filter_to_top_courses(silver.filter(self.window.covers()), top_courses)
            .groupBy(*COURSE_KEY, "year", "term")
            .agg(
                *(
                    F.sum(count_col).alias(name)
                    for count_col, name in BREAKDOWN_MEASURES.items()
                )
            )
        )

    def _by_year(self, silver: DataFrame, measure: Column) -> DataFrame:
        return silver.filter(self.window.covers()).groupBy("year").agg(measure)

    def _table(self, base_name: str, comment: str) -> Table:
        first, last = self.window.first, self.window.last
        return Table(
            f"gold_{base_name}_{first}_{last}", f"{comment}, {first} to {last}"
        )


DEFAULT_GOLD = Gold()
