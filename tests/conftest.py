import os
from pathlib import Path

import pytest

from reportsync import Warehouse, build_session

# Force cluster-scale query plans on small data by disabling broadcast joins and partition coalescing.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,awkward,empty",
        help="inputs of the end-to-end tests: folders in TEST_DATA_DIR, 'empty', or 'awkward' followed by any seed",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with task retries and a daylight saving time zone, neither of which should affect results."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread_spark(spark):
    """A session that forces shuffles, so small inputs exercise the code paths for large data."""
    session = spark.newSession()
    for key, value in FORCE_SHUFFLE_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
