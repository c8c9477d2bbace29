import os
import time
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_data
from tests.helpers import CLUSTER_LIKE_CONF, session_settings
from threadtone.session import build_spark_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark converts collected timestamps to the local time zone, so pin it to UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_spark_session("local[*]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_data(spark, data_dir)
    return data_dir


@pytest.fixture
def cluster_like(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield
