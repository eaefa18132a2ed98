"""Spark session helpers. The library works with any session; these settings tune performance."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Reports compress so well that Spark's default minimum split of 4 MB would hold 300,000 rows.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}
# The default maximum of 128 MB would hold millions of rows and need gigabytes to sort or group.
BOUNDED_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    **SMALL_SPLIT_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings, leaving master and memory to spark-submit."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("rollbook")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of the block, skipping keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Scale task count rather than task size with `rows` for actions within the block.

    Caps the input split size and uses at least one shuffle partition per input partition.
    """
    spark = rows.sparkSession
    with default_settings(spark, BOUNDED_SPLIT_SETTINGS):
        original_partitions = get_shuffle_partitions(spark)
        spark.conf.set(
            _SHUFFLE_PARTITIONS,
            max(original_partitions, rows.select("*").rdd.getNumPartitions()),
        )
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    A failed action does not cancel the others; its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
