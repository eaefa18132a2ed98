"""Split and normalize instructor names, and filter out placeholders."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.layout import UNKNOWN

TEAM_SEPARATOR = ";"
# Cell values that indicate a missing instructor name.
PLACEHOLDERS = ("", UNKNOWN, "Staff")


def split_names(cell: Column) -> Column:
    """Split an instructor cell into distinct entries, trimming surrounding spaces."""
    return F.array_distinct(F.split(F.trim(cell), f" *{TEAM_SEPARATOR} *"))


def extract_team_members(cell: Column) -> Column:
    """Return the names in an instructor cell, excluding placeholders."""
    return F.array_except(split_names(cell), F.lit(list(PLACEHOLDERS)))


def normalize_name(name: Column) -> Column:
    """Lowercase the ASCII letters in a name, then collapse and trim whitespace."""
    lower_case = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lower_case, "[ \t\n\N{NO-BREAK SPACE}]+", " "))
