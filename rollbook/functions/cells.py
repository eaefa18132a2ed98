"""Parsers for report cells. These expressions never raise on malformed input, even in ANSI mode."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT_PATTERN = r"^[ \t\r\n]*[+-]?[0-9]+(\.[0-9]*)?[ \t\r\n]*\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Ordered from narrowest to widest: each type can hold all values of the types before it.
CELL_TYPES = ("void", "int", "bigint", "double", "string")


def is_plain_count(cell: Column) -> Column:
    """Check whether a cell is '0' to '99'. This fast path avoids a regex for nearly all counts."""
    return cell.isin(_plain_count_literals())


def parse_count(cell: Column) -> Column:
    """Parse the integer part of a count like ' 12 ' or '12.9'; null if invalid or on int32 overflow."""
    integer_part = F.substring_index(cell, ".", 1).try_cast("int")
    return F.when(is_plain_count(cell), cell.try_cast("int")).when(
        cell.rlike(_COUNT_PATTERN), integer_part
    )


def classify_count_loss(cell: Column) -> Column:
    """Classify data loss from parsing a non-null count: 'zeroed', 'truncated' or null if lossless."""
    return F.when(parse_count(cell).isNull(), "zeroed").when(
        cell.rlike(r"\.0*[1-9]"), "truncated"
    )


def cell_type_rank(cell: Column) -> Column:
    """Return the index in CELL_TYPES of the narrowest type that can hold the untrimmed cell."""
    rank = CELL_TYPES.index
    return (
        F.when(cell.isNull(), rank("void"))
        .when(is_plain_count(cell), rank("int"))
        .when(~cell.rlike(_NUMBER_PATTERN), rank("string"))
        .when(~cell.rlike(_INTEGER_PATTERN), rank("double"))
        .when(cell.try_cast("int").isNotNull(), rank("int"))
        .when(cell.try_cast("bigint").isNotNull(), rank("bigint"))
        .otherwise(rank("double"))
    )


def extract_int(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group of the first match as an int; null if unmatched or on int32 overflow."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0).try_cast("int")


@cache
def _plain_count_literals() -> list[Column]:
    return [F.lit(str(count)) for count in range(100)]
