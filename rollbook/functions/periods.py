"""Helpers for years, terms and calendar dates."""

from dataclasses import dataclass

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from rollbook.functions.cells import extract_int
from rollbook.layout import NO_YEAR, UNKNOWN

CENTURY = 2000


@dataclass(frozen=True)
class YearWindow:
    """The inclusive range of years that a report covers."""

    first: int = 2014
    last: int = 2026

    def __post_init__(self) -> None:
        if not NO_YEAR < self.first <= self.last:
            raise ValueError(f"not a window of years: {self.first} to {self.last}")

    @property
    def years(self) -> range:
        return range(self.first, self.last + 1)

    def covers(self, column: str = "year") -> Column:
        return F.col(column).between(self.first, self.last)


REPORTING_YEARS = YearWindow()


def has_period() -> Column:
    """Check whether both the year and the term of a row are known."""
    return (F.col("year") != NO_YEAR) & (F.col("term") != UNKNOWN)


def period_index() -> Column:
    """Return a sequential index that increases by one with each Spring or Fall term."""
    return F.col("year") * 2 + (F.col("term") == "Fall").cast("int")


def previous_year_value(value: Column, *partition_columns: str) -> Column:
    """Return the previous calendar year's value. Rows must be unique by `partition_columns` and year."""
    return F.max(value).over(
        Window.partitionBy(*partition_columns).orderBy("year").rangeBetween(-1, -1)
    )


def extract_date(text: Column, pattern: str) -> Column:
    """Parse a date from a pattern's month, day and year capture groups; null if missing or invalid.

    Two-digit years are interpreted as 20xx.
    """
    month, day, raw_year = (extract_int(text, pattern, group) for group in (1, 2, 3))
    is_two_digit_year = F.length(F.regexp_extract(text, pattern, 3)) == 2
    year = F.when(is_two_digit_year, raw_year + CENTURY).when(raw_year > 0, raw_year)
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")
