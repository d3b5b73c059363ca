"""Shared fixtures for the Spark session, test data and temporary storage."""

import os

import pytest

from shelfmark import session as session_module
from shelfmark.session import get_session, create_scratch_database

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR that the queries run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        # Retry failed tasks once to mimic a cluster.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a half-hour UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--data-set")
    )


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of a test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def checkpointed_plans(monkeypatch):
    """Capture physical plans before checkpointing truncates their lineage."""
    plans = []
    original_checkpoint = session_module.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(session_module, "checkpoint", checkpoint_spy)
    return plans


@pytest.fixture
def tiny_limits(settings):
    """Lower the size limits so that a few hundred rows exercise the code paths for cluster-scale data."""
    settings(
        {
            "spark.shelfmark.maxBroadcastVectors": "6",
            "spark.shelfmark.maxBroadcastBytes": "1",
            "spark.shelfmark.maxTaskVectors": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request):
    """Run a test twice: once within the broadcast limits and once exceeding them."""
    if request.param == "shuffled":
        request.getfixturevalue("tiny_limits")
