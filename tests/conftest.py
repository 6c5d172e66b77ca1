import os

import pytest

from pisolake.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
            # Use a time zone with daylight saving to expose unintended timestamp conversions.
            "spark.sql.session.timeZone": "Europe/Madrid",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_lake():
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def sample_lake():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_lake():
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_lake(tmp_path_factory):
    return samples.write_lake(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory):
    return samples.write_lake(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample_lake", "awkward_lake"])
def lake(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_lake(tmp_path_factory):
    """Return a factory that builds a lake from rows by table, leaving other source tables empty."""
    return lambda rows_by_table: samples.write_lake(
        tmp_path_factory.mktemp("lake"), rows_by_table
    )


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
