"""Bounded-size sampling for fitting centroids, dictionaries, axes and trees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import top_per_group
from rollbook.sources.folders import materialize

_HASH_RANGE = 2**40
# For very small samples, 2x oversampling alone would too often yield too few candidates.
_EXTRA_CANDIDATES = 64


def bounded_sample(rows: DataFrame, size: int, total: int) -> DataFrame:
    """Sample up to `size` distinct rows by row hash. `total` is an upper bound on the row count.

    The scan is prefiltered to about `2 * size` rows, so the sort does not grow with the table.
    """
    row_hash = F.pmod(F.xxhash64(*rows.columns), F.lit(_HASH_RANGE))
    candidates = rows.filter(row_hash < _HASH_RANGE * 2 * size / max(total, 1))
    return candidates.distinct().orderBy(row_hash).limit(size)


def bottom_k_hashes(rows: DataFrame, group: str, size: int) -> DataFrame:
    """Return the `size` smallest distinct 64-bit `hash` values for each non-null `group`.

    Hashes are uniformly distributed, so their rank can be estimated from the group's count. Only
    about `2 * size` candidates are ranked, regardless of the group's size or partitioning.
    """
    hashes = materialize(rows.select(group, "hash").distinct())
    with_counts = lookup_join(hashes, hashes.groupBy(group).count(), [group])
    expected_rank = (F.col("hash") / 2.0**64 + 0.5) * F.col("count")
    candidates = with_counts.filter(expected_rank <= 2 * size + _EXTRA_CANDIDATES)
    return top_per_group(candidates, [group], ["hash"], size).select(group, "hash")
