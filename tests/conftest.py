from __future__ import annotations

import os

import pytest

from gridspark import Notebook, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession. It uses a non-UTC time zone, which must not affect results."""
    settings = {
        "spark.driver.memory": "4g",
        # No test runs long enough to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session(4, settings)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    """Path to a copy of the test tables with nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(path := os.path.join(os.path.dirname(data_dir), "odd")):
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return path


@pytest.fixture
def notebook(spark, tmp_path):
    return Notebook(spark, files=str(tmp_path))


@pytest.fixture
def configure(spark):
    """Override Spark settings for the duration of a test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure, monkeypatch):
    """Force large-input code paths on small DataFrames: many partitions and no auto-broadcast."""
    monkeypatch.setattr("gridspark.operators.windows.SINGLE_SLICE_ROWS", -1)
    monkeypatch.setattr("gridspark.operators.windows.SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr("gridspark.operators.windows.HOT_GROUP_ROWS", 4)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "9",
        }
    )
