"""Small combinators for conditions and ratios."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    return reduce(operator.or_, map(F.isnull, columns))


def first_matching_label(conditions: Mapping[str | int, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)
