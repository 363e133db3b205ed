"""Test that results stay correct when executors lose all cached and shuffle data mid-job."""

import pytest

from cachetally.plans import ingest, live, users
from cachetally.sources.warehouse import Table
from tests.comparing import assert_matches_sql


def _simulate_executor_loss(spark) -> None:
    """Evict all cached blocks and unregister shuffle outputs to force recomputation."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (ingest.ingest_raw_lines, ingest.INGEST_RAW_LINES_SQL),
        (live.stream_proxy_load_windows, live.STREAM_PROXY_LOAD_WINDOWS_SQL),
        (users.linked_client_identities, users.LINKED_CLIENT_IDENTITIES_SQL),
    ],
    ids=["ids", "streaming state", "iteration"],
)
def test_tolerates_executor_loss_before_every_write(
    spark, awkward_folder, monkeypatch, plan, sql
):
    original_insert = Table._insert

    def insert_after_executor_loss(*args, **kwargs) -> None:
        _simulate_executor_loss(spark)
        original_insert(*args, **kwargs)

    monkeypatch.setattr(Table, "_insert", insert_after_executor_loss)
    result_df = plan(spark, awkward_folder)
    _simulate_executor_loss(spark)
    assert_matches_sql(result_df, sql, awkward_folder)
