"""Shared fixtures for Spark sessions and input tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tabsift.session import BROADCAST_LIMIT_KEY, build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import install_plan_capture, override_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # The remaining settings only reduce Spark's per-job overhead, which dominates on tables this small.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    with pytest.MonkeyPatch.context() as monkeypatch:
        install_plan_capture(monkeypatch)
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the insurance dataset directories: those in TEST_DATA_DIR, plus generated edge-case and empty ones."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables")
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "dirty": str(data_root / "odd"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def sessions(spark):
    """Return the shared session and a second session with the broadcast limit set to zero."""
    distributed_session = spark.newSession()
    distributed_session.conf.set(BROADCAST_LIMIT_KEY, "0")
    return {"broadcast": spark, "distributed": distributed_session}


@pytest.fixture(scope="module")
def pool():
    """Provide a thread pool for running a module's queries concurrently, since each leaves most cores idle."""
    executor = ThreadPoolExecutor(5)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def nothing_is_small(spark):
    """Set the broadcast limit to zero to force the code paths for data that is too large to broadcast."""
    with override_conf(spark, BROADCAST_LIMIT_KEY, "0"):
        yield


@pytest.fixture(params=["broadcast", "distributed"])
def either_size(request):
    """Run a test twice: with the default broadcast limit and with `nothing_is_small`."""
    if request.param == "distributed":
        request.getfixturevalue("nothing_is_small")
