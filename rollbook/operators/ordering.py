"""Top-N, prefix sum and lag over groups that may be too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.sources.folders import materialize

_BLOCK_COLUMN = "_block"


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    position: str = "position",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle (a window group limit), so each task
    shuffles at most `limit` rows per group, regardless of group size.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > threshold:
        indexed = with_exclusive_prefix_sum(rows, group, order, F.lit(1), position)
        ranked = indexed.withColumn(position, F.col(position) + 1)
    else:
        window = Window.partitionBy(*group).orderBy(*order)
        ranked = rows.withColumn(position, F.row_number().over(window))
    top_rows = ranked.filter(F.col(position) <= limit)
    return top_rows.withColumn(position, F.col(position).cast("int"))


def with_exclusive_prefix_sum(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    weight: Column,
    name: str,
) -> DataFrame:
    """Add the sum of `weight` over the preceding rows in the group, or 0 for the first row.

    Group columns must not be null. Ties in `order` are broken arbitrarily.
    """
    blocks = _assign_range_blocks(rows, group, order)

    def prefix_sum(
        value: Column, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding), F.lit(0))

    offsets = (
        blocks.groupBy(*group, _BLOCK_COLUMN)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *group,
            _BLOCK_COLUMN,
            prefix_sum(F.col("_weight"), group, [_BLOCK_COLUMN]).alias("_carried")
        )
    )
    total = F.col("_carried") + prefix_sum(weight, [*group, _BLOCK_COLUMN], order)
    return blocks.join(offsets, [*group, _BLOCK_COLUMN]).select(
        *rows.columns, total.alias(name)
    )


def with_lag(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add `value_col` from the previous row in the group, or null for the first row.

    Group columns and `value_col` must not be null, and `order` must be unique within a group.
    """
    blocks = _assign_range_blocks(rows, group, order)
    prev_block_value = F.lag("_last").over(
        Window.partitionBy(*group).orderBy(_BLOCK_COLUMN)
    )
    block_lags = (
        blocks.groupBy(*group, _BLOCK_COLUMN)
        .agg(F.max_by(value_col, F.struct(*order)).alias("_last"))
        .select(*group, _BLOCK_COLUMN, prev_block_value.alias("_carried"))
    )
    local_lag = F.lag(value_col).over(
        Window.partitionBy(*group, _BLOCK_COLUMN).orderBy(*order)
    )
    lag = F.coalesce(local_lag, "_carried")
    return blocks.join(block_lags, [*group, _BLOCK_COLUMN]).select(
        *rows.columns, lag.alias(name)
    )


def _assign_range_blocks(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows into numbered blocks of roughly equal size, one per task.

    Windows then run within a block, and group-wide windows see only one row per block. The range
    boundaries are sampled, so the result is materialized to keep them the same for every consumer.
    """
    partitioned = rows.repartitionByRange(*group, *order)
    return materialize(partitioned.withColumn(_BLOCK_COLUMN, F.spark_partition_id()))
