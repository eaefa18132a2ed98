"""Exact quantiles from histograms.

Class sizes have low cardinality, so counting each value first reduces even the largest group to one
row per distinct size before sorting.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import with_exclusive_prefix_sum
from rollbook.sources.folders import materialize

FREQUENCY = "frequency"

# Maximum number of distinct values per group to sort in a single task.
MAX_WINDOW_ROWS = 100_000


def histogram(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    return df.groupBy(*group, value_col).agg(F.count("*").alias(FREQUENCY))


def with_quantiles(
    counts: DataFrame,
    group: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add `group_size` and the group's interpolated quantiles to each histogram row.

    Uses a window if no group exceeds `max_window_rows`, and a distributed prefix sum otherwise.
    """
    counts = materialize(counts.drop("group_size"))
    total = F.sum(FREQUENCY)
    groups = counts.groupBy(*group)
    if groups.count().filter(F.col("count") > max_window_rows).isEmpty():
        window = Window.partitionBy(*group)
        preceding = window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
        ranked = counts.withColumns(
            {
                "_before": F.coalesce(total.over(preceding), F.lit(0)),
                "group_size": total.over(window),
            }
        )
        quantiles = _quantile_columns(
            value_col, fractions, lambda col: F.max(col).over(window)
        )
        return ranked.select(*counts.columns, "group_size", *quantiles)

    ranked = with_exclusive_prefix_sum(
        counts, group, [value_col], F.col(FREQUENCY), "_before"
    )
    summaries = (
        lookup_join(ranked, groups.agg(total.alias("group_size")), group)
        .groupBy(*group, "group_size")
        .agg(*_quantile_columns(value_col, fractions, F.max))
    )
    return lookup_join(counts, summaries, group).select(
        *counts.columns, "group_size", *fractions
    )


def _quantile_columns(
    value_col: str,
    fractions: Mapping[str, float],
    group_max: Callable[[Column], Column],
) -> list[Column]:
    def value_at(index: Column) -> Column:
        return group_max(
            F.when(F.col("_before") <= index, F.col(value_col).cast("double"))
        )

    def quantile(fraction: float) -> Column:
        index = (F.col("group_size") - 1) * fraction
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        return lower + (upper - lower) * (index - F.floor(index))

    return [quantile(fraction).alias(name) for name, fraction in fractions.items()]
