"""Shared fixtures: a single Spark session and the test tables."""

import json
import os
from pathlib import Path

import pytest

from cachetally.session import build_session
from tests.awkward import write_with_edge_case_rows
from tests.stopping import FaultInjectingWarehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # Thousands of small queries would fill the JVM's default code cache.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The root directory of the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(data_root, tmp_path_factory) -> str:
    """A directory containing the sf0.01 tables with edge-case rows mixed in."""
    return write_with_edge_case_rows(
        data_root / "sf0.01", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def warehouse(spark):
    return FaultInjectingWarehouse(spark)


@pytest.fixture
def log(warehouse):
    """A log table that doesn't exist yet."""
    return warehouse.table("access_log")


@pytest.fixture
def event_log(spark, tmp_path):
    """Record Spark's event log. Yields a function that stops recording and returns the events."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = getattr(jvm, "org.apache.spark.scheduler.EventLoggingListener")(
        "events",
        getattr(jvm, "scala.Option").empty(),
        getattr(jvm, "java.net.URI")(tmp_path.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    spark_context.addSparkListener(listener)

    def read_events() -> list[dict]:
        spark_context.listenerBus().waitUntilEmpty(120_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
        event_prefixes = (
            '{"Event":"SparkListenerJobStart"',
            '{"Event":"SparkListenerTaskEnd"',
        )
        with Path(tmp_path, "events").open() as lines:
            return [
                json.loads(line) for line in lines if line.startswith(event_prefixes)
            ]

    yield read_events
    spark_context.removeSparkListener(listener)
