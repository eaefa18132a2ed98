"""Joins that tolerate key skew and scale as both sides grow."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import any_null
from rollbook.session import get_shuffle_partitions
from rollbook.sources.folders import materialize

# Hash buckets per shuffle partition for hot key detection. With more buckets, fewer regular keys
# collide with a hot key and get replicated along with it.
_BUCKETS_PER_PARTITION = 16
# Hot key splits are smaller than an average partition, since several may hash to the same task.
_PIECES_PER_SHARE = 4
# Each hash join task holds its partition of the lookup in memory.
_LOOKUP_ROWS_PER_TASK = 250_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be skewed, to a lookup table with few rows per key.

    `how` is 'inner', 'left', 'semi' or 'anti'. The lookup is broadcast if it is within
    `spark.sql.autoBroadcastJoinThreshold`; otherwise the join is salted. Spark often greatly
    overestimates the size of an aggregate or join, so a lookup that appears too large is
    materialized and measured before falling back to shuffling `df`.
    """
    if not fits_broadcast(lookup):
        lookup = materialize(lookup)
        if not fits_broadcast(lookup):
            return salted_join(df, lookup, on, how)
    return df.join(F.broadcast(lookup), list(on), how)


def star_join(
    df: DataFrame, lookups: Mapping[str, DataFrame], key_source: DataFrame | None = None
) -> DataFrame:
    """Inner-join `df` to materialized lookups that grow with it, given by join key in `lookups`.

    Only distinct key combinations are joined to each lookup. `df` is then shuffled once to join the
    result and is never sorted, so it does not spill. List the widest lookup last, since columns of
    earlier lookups are carried through later shuffles. If `df` comes from an upstream join, pass
    that join's input as `key_source` so that the upstream join runs only once.
    """
    key_source = df if key_source is None else key_source
    distinct_keys = enriched = materialize(key_source.select(*lookups).distinct())
    for join_key, lookup in lookups.items():
        enriched = _salted_inner_join(
            enriched, lookup, [join_key], distinct_keys, lookup.count()
        )
    return _salted_inner_join(
        df, enriched, list(lookups), key_source, distinct_keys.count()
    )


def with_match_flag(df: DataFrame, reference: DataFrame, flag_col: str) -> DataFrame:
    """Flag the rows that have a match in `reference` on all of its columns. Nulls never match.

    If `reference` is too large to broadcast, the few unmatched keys are found with an anti join
    and used as the lookup instead. This shuffles only the distinct keys, not the rows of `df`.
    """
    join_keys = reference.columns
    in_lookup = F.isnotnull(flag_col)
    if fits_broadcast(reference):
        lookup = reference.distinct()
        has_match = in_lookup
    else:
        lookup = materialize(
            df.select(*join_keys).distinct().join(reference, join_keys, "anti")
        )
        has_match = ~in_lookup & ~any_null(join_keys)
    joined = lookup_join(
        df, lookup.withColumn(flag_col, F.lit(True)), join_keys, "left"
    )
    return joined.select(*df.columns, has_match.alias(flag_col))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that spreads each hot key across tasks in proportion to its share of `df`.

    The salt is a hash of the row's values and its input partition id. The values split a key that
    is concentrated in one partition, and the partition id splits duplicate rows. Unlike a random
    salt, both are deterministic across task retries.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    salted_df, salted_lookup, join_keys = _salt_hot_keys(
        df, lookup, on, df, num_partitions
    )
    return salted_df.join(salted_lookup, join_keys, how).drop("_salt")


def _salted_inner_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    key_source: DataFrame,
    lookup_count: int,
) -> DataFrame:
    """Run a salted inner join, detecting hot keys in `key_source` so `df` is computed only once."""
    min_partitions = get_shuffle_partitions(df.sparkSession)
    num_partitions = max(
        min_partitions, math.ceil(lookup_count / _LOOKUP_ROWS_PER_TASK)
    )
    salted_df, salted_lookup, keys = _salt_hot_keys(
        df, lookup, on, key_source, num_partitions
    )
    build_side = salted_lookup.repartition(num_partitions, *keys).hint("shuffle_hash")
    return (
        salted_df.repartition(num_partitions, *keys)
        .join(build_side, keys)
        .drop("_salt")
    )


def _salt_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    key_source: DataFrame,
    num_partitions: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys, adding `_salt` if `key_source` has hot keys."""
    spark = df.sparkSession
    keys = [F.col(name).cast(df.schema[name].dataType) for name in on]
    bucket = F.pmod(
        F.hash(*keys), F.lit(num_partitions * _BUCKETS_PER_PARTITION)
    ).alias("_bucket")

    sizes = dict(key_source.groupBy(bucket).count().collect())
    avg_partition_size = sum(sizes.values()) / num_partitions
    split_size = avg_partition_size / _PIECES_PER_SHARE
    hot_buckets = {
        b: math.ceil(n / split_size) for b, n in sizes.items() if n > avg_partition_size
    }
    if not hot_buckets:
        return df, lookup, list(on)

    # Safe to broadcast: there are always fewer hot buckets than partitions.
    split_rows = F.inline(
        F.arrays_zip(F.lit(list(hot_buckets)), F.lit(list(hot_buckets.values())))
    )
    splits = F.broadcast(
        spark.range(0, 1, 1, 1).select(split_rows).toDF("_bucket", "_splits")
    )
    num_splits = F.coalesce("_splits", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        bucketed = side.select("*", bucket).join(splits, "_bucket", "left")
        return bucketed.select(*side.columns, salt.alias("_salt"))

    hash_cols = [
        f"`{name}`"
        for name, dtype in df.dtypes
        if "<" not in dtype and dtype != "variant"
    ]
    salted_df = with_salt(
        df, F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), num_splits)
    )
    salted_lookup = with_salt(lookup, F.explode(F.sequence(F.lit(0), num_splits - 1)))
    return salted_df, salted_lookup, [*on, "_salt"]
