"""Extract metadata from a report's file path: the school folder, year and term."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.cells import extract_int
from rollbook.functions.periods import CENTURY, extract_date
from rollbook.layout import UNKNOWN

# Report file naming conventions: 'fall_2015.xlsx', 'Spring_2016.xlsx' or '3.19.24.xlsx'.
WORKBOOK_EXTENSION = ".xlsx"
YEAR_PATTERN = r"_((?:19|20)[0-9]{2})"
DATE_STAMP_PATTERN = r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{2})"
TERMS = ("Fall", "Spring")


def extract_folder(path: Column) -> Column:
    """Return the path before the last slash, or '' if there is none. Each school has one folder."""
    # Slicing by bytes avoids three character scans of every row's path.
    num_bytes = F.octet_length(path) - F.octet_length(_basename(path)) - 1
    return F.substring(path.cast("binary"), 1, num_bytes).cast("string")


def extract_workbook_name(path: Column) -> Column:
    """Return the basename of a path ending in '.xlsx', or an empty string for any other path."""
    return F.when(path.endswith(WORKBOOK_EXTENSION), _basename(path)).otherwise("")


def strip_extension(filename: Column) -> Column:
    return F.left(filename, F.length(filename) - len(WORKBOOK_EXTENSION))


def parse_filename_year(filename: Column) -> Column:
    """Parse a filename's four-digit year, falling back to its date stamp; null if it has neither."""
    return F.coalesce(
        extract_int(filename, YEAR_PATTERN),
        extract_int(filename, DATE_STAMP_PATTERN, 3) + CENTURY,
    )


def parse_filename_term(filename: Column) -> Column:
    """Return the first of TERMS found in a filename, capitalized or lowercase; otherwise 'Unknown'."""
    matches = [
        F.when(filename.contains(term) | filename.contains(term.lower()), term)
        for term in TERMS
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN))


def parse_filename_date(filename: Column) -> Column:
    """Parse the first date stamp in a filename; null if it is missing or not a valid date."""
    return extract_date(filename, DATE_STAMP_PATTERN)


def _basename(path: Column) -> Column:
    return F.substring_index(path, "/", -1)
