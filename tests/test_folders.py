"""Tests for scratch directories and input paths with special characters."""

import shutil

import pytest

from rollbook.plans.queries import bronze_enrollment
from rollbook.session import default_settings
from rollbook.sources.folders import (
    IterationCheckpointer,
    materialize,
    temporary_scratch,
)
from rollbook.sources.reports import read_bronze


@pytest.fixture
def session(spark, tmp_path):
    """Create a session that uses `tmp_path` as the shared checkpoint directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def test_materialize_writes_to_shared_checkpoint_dir(session, tmp_path):
    materialized_df = materialize(session.range(10))
    assert materialized_df.count() == 10
    assert all(
        file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
    )


def test_materialize_requires_checkpoint_dir_on_cluster(session, monkeypatch):
    session.conf.unset("spark.checkpoint.dir")
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize(session.range(1))


def test_temporary_scratch_cleans_up_only_its_own_files(session, tmp_path):
    materialize(session.range(3))
    existing_paths = set(tmp_path.rglob("*"))
    with temporary_scratch(session):
        materialize(session.range(5))
        assert set(tmp_path.rglob("*")) > existing_paths
    assert set(tmp_path.rglob("*")) == existing_paths


def test_checkpointer_retains_only_latest_iteration(session, tmp_path):
    checkpointer, state_df = IterationCheckpointer(session), session.range(4)
    for _ in range(3):
        state_df = checkpointer.store(
            lambda df: materialize(df).selectExpr("id + 1 AS id"), state_df
        )
    assert sorted(row.id for row in state_df.collect()) == [3, 4, 5, 6]
    assert len({file.parent for file in tmp_path.rglob("*.parquet")}) == 1


def test_default_settings_preserve_user_config_and_reset_on_exit(session):
    user_key = "spark.sql.files.maxPartitionNum"
    unset_key = "spark.sql.files.minPartitionNum"
    session.conf.set(user_key, "7")
    with default_settings(session, {user_key: "1", unset_key: "2"}):
        assert (session.conf.get(user_key), session.conf.get(unset_key)) == ("7", "2")
    assert (session.conf.get(user_key), session.conf.get(unset_key, None)) == (
        "7",
        None,
    )


@pytest.mark.parametrize(
    "file", ["report_rows.parquet", "report_rows.parquet/part.parquet"]
)
def test_reads_data_dir_with_special_characters(spark, data_root, tmp_path, file):
    data_dir = tmp_path / "fall [final] 100%"
    (data_dir / file).parent.mkdir(parents=True)
    shutil.copyfile(data_root / "sf0.001" / "report_rows.parquet", data_dir / file)
    streamed_df = bronze_enrollment(spark, str(data_dir))
    assert streamed_df.count() == read_bronze(spark, str(data_dir)).count() > 0
