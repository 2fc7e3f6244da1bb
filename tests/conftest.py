from __future__ import annotations

import pytest

from bazaarlens.runtime.session import create_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import sample_dir, session_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Enlarge the codegen cache because the tests run the same small plans many times.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Use a zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with create_session("tests", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module", params=["sf0.01", "awkward"])
def data_dir(request, awkward_dir):
    """Run against the sample and edge-case datasets, unless the test overrides the parameters."""
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
