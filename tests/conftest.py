"""Shared fixtures: a local SparkSession, sample tables and temporary warehouses."""

import os
import threading
from pathlib import Path

import pytest

from hirescope.operators.broadcasts import BROADCAST_IDS_SETTING
from hirescope.operators.ordered import ROWS_PER_KEY_SETTING
from hirescope.session import build_session, session_settings
from hirescope.sources.schemas import JOURNAL, STATUS_MAP
from hirescope.sources.warehouse import Warehouse
from tests.builders import STATUS_ENTRIES, make_df

MAX_INJECTED_FAILURES = 12
LARGE_DATA_CONF = {
    ROWS_PER_KEY_SETTING: "5",
    BROADCAST_IDS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.driver.memory": "4g", "spark.stage.maxConsecutiveAttempts": "50"}
    session = build_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: split hot keys and broadcast only tiny lookup tables."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def store(spark, warehouse):
    """Return a function that appends journal rows and seeds the status lookup if it is missing."""

    def append_journal_rows(*rows: dict) -> Warehouse:
        with warehouse.update() as update:
            update.append(JOURNAL, make_df(spark, JOURNAL, rows))
            if not update.holds(STATUS_MAP):
                update.replace(STATUS_MAP, make_df(spark, STATUS_MAP, STATUS_ENTRIES))
        return warehouse

    return append_journal_rows


@pytest.fixture
def losing_shuffle_outputs(spark):
    """Simulate executor loss by repeatedly dropping all shuffle outputs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        for _ in range(MAX_INJECTED_FAILURES):
            if not stop_event.wait(0.5):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()
