"""Spark test helpers for simulating large inputs and crashes, and for collecting task metrics."""

import json
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


def create_cluster_like_session(spark: SparkSession) -> SparkSession:
    """Create a session without auto-broadcast or partition coalescing, to run large-data plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def remove_last_commits(target: Path, table: str = "*") -> None:
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    commit_dirs = list(target.glob(f"**/checkpoints/{table}/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(commit.name) for commit in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run `action` and return its per-task metrics, read from an event log written to `log_dir`."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = context.getConf()
    log_name = f"events-{uuid4().hex}"
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / log_name).read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
