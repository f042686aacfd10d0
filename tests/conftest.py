import os

import pytest

from scanprep.session import build_session
from tests.support import awkward
from tests.support.checks import settings_changed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    # Four cores, and two attempts per task.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_study():
    """Return the path to the sample tables at the scale factor set by TEST_SCALE."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_study(spark, tmp_path_factory):
    return awkward.write_study(
        tmp_path_factory.mktemp("awkward"), awkward.build_table_rows()
    )


@pytest.fixture(params=["sample_study", "awkward_study"])
def study(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_changed(spark, settings):
        yield
