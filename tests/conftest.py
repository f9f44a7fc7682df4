"""Shared fixtures for all tests."""

import os

import pytest

from sidelined.operators.prepared import read_panel
from sidelined.session import build_session
from tests.odd_rows import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Allow two attempts per task so tests can exercise retries.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # DST transitions in this zone used to skip midnight, which exposes results that depend on the time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("sidelined tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Path to the smallest sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def learning_dir():
    """Path to a sample dataset with enough labelled rows to train a model."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, data_dir, tmp_path_factory):
    """Path to a copy of the smallest sample dataset with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_panel(spark, odd_dir):
    return read_panel(spark, odd_dir)


@pytest.fixture(scope="session")
def panel(spark, data_dir):
    return read_panel(spark, data_dir)


@pytest.fixture(scope="session")
def learning_panel(spark, learning_dir):
    return read_panel(spark, learning_dir)


@pytest.fixture(params=["small", "large"])
def either_size(request, spark, monkeypatch):
    """Run a test twice: with the defaults, and with size thresholds lowered to force the large-table code paths."""
    if request.param == "small":
        yield
        return
    monkeypatch.setattr("sidelined.operators.joins.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("sidelined.operators.joins.HOT_KEY_SHARE", 0.2)
    monkeypatch.setattr("sidelined.operators.ranking.MAX_UNSLICED_VALUES", 0)
    monkeypatch.setattr("sidelined.operators.keywords.MAX_INLINE_RULES", 0)
    monkeypatch.setattr("sidelined.operators.folding.FAN_IN", 2)
    monkeypatch.setattr("sidelined.runtime.intermediates.OBSERVATION_WAIT_SECONDS", 0)
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
