import os

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import new_session_with_config, write_dataset
from tillwatch import Lake, build_session, sizing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a non-UTC time zone to expose time-zone-dependent results.

    Failed tasks are retried once to mimic a cluster.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Create a session that exercises the large-scale code paths on small data.

    Automatic broadcast joins are disabled, and low thresholds make many keys count as hot keys.
    """
    return new_session_with_config(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            sizing.REPARTITION_BELOW_BYTES.setting: "0",
            sizing.HOT_KEY_ROWS.setting: "15",
            sizing.ROWS_PER_LOAD.setting: "60",
            sizing.TRIGGERS_PER_SUMMARY.setting: "2",
        },
    )


@pytest.fixture
def lake(spark):
    return Lake(spark)


@pytest.fixture(scope="session")
def usual_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
