"""Estimate the number of tasks for a stage from its data size.

A session's shuffle partition count is tuned for the full corpus. Intermediate data (edges, gaps,
candidates) is much smaller and shrinks with each iteration, but would still incur the overhead of
that many tasks, Python workers and files. Stages therefore coalesce according to their data size,
which is a no-op for large inputs.
"""

from pyspark.sql import SparkSession

_BYTES_PER_TASK = 16 * 2**20
# Estimated in-memory size of a row with a few numeric columns.
NARROW_ROW_BYTES = 64


def estimate_num_tasks(spark: SparkSession, total_bytes: int) -> int:
    """Return a task count large enough to use every core and bound the bytes per task."""
    return max(
        spark.sparkContext.defaultParallelism, -(-total_bytes // _BYTES_PER_TASK)
    )
