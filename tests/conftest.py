import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from billfold.operators.sizing import BROADCAST_LIMIT
from billfold.session import build_session
from tests.support.tables import InputFolder

# Limit the number of examples, since each is a full table and runs a Spark job.
settings.register_profile(
    "spark",
    max_examples=4,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to realistic sample feeds and reference lists."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def folder(tmp_path) -> InputFolder:
    """Create an input folder with empty feeds and the minimum reference data to run a report."""
    return InputFolder(tmp_path / "input")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Treat every lookup as too large to broadcast."""
    configure(BROADCAST_LIMIT, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE coalescing so small tables span multiple partitions, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
