import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollbook.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.sessions import create_cluster_like_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )


@pytest.fixture(scope="session")
def cluster(spark) -> SparkSession:
    return create_cluster_like_session(spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder that holds the sample tables at each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return folder


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return folder
