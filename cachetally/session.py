"""SparkSession helpers and default configuration for the library's jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
_MIN_ROWS_PER_TASK = 100_000

# These settings don't affect results: the library also runs in any caller-provided session.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Reduce per-query overhead, since each micro-batch runs a dozen queries: generated code is
    # compiled once and reused, and neither call sites nor long plan descriptions are recorded.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("cachetally")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_DEFAULT_SPARK_CONF, **(overrides or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of `spark` plus `overrides`, leaving `spark` unchanged."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(name) != value:
            # Spark rejects changes to application-wide configs, which both sessions share anyway.
            with suppress(AnalysisException):
                session.conf.set(name, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count for `row_count` rows, capped at `get_shuffle_partitions`.

    Small inputs get at most one partition per core to avoid many tiny tasks.
    """
    target_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return min(get_shuffle_partitions(spark), target_partitions)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark job per item concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
