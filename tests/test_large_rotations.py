"""Test that large rotations shuffle each row once and are as crash-safe as small ones."""

import pytest

from cachetally.jobs.conversion import copy_log, copy_summary
from cachetally.jobs.rotation import rotate
from cachetally.operators.rollup import summarise
from cachetally.schema import SUMMARY_SCHEMA
from cachetally.sources import totals
from cachetally.sources.days import count_rows_per_day
from tests.building import SECONDS_PER_DAY, START_EPOCH, create_log_df, march, request
from tests.comparing import assert_same_rows
from tests.costs import count_shuffled_records
from tests.stopping import FaultInjectingWarehouse, SimulatedCrash


@pytest.fixture
def tables(spark, monkeypatch):
    """Return log and summary tables for multi-task aggregation, and the expected merged summary."""
    monkeypatch.setattr(totals, "_MIN_ROWS_FOR_PIECES", 1000, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warehouse = FaultInjectingWarehouse(session)
    requests = [
        request(n, START_EPOCH + n % 2 * SECONDS_PER_DAY, username=str(n))
        for n in range(1, 2001)
    ]
    log_df = create_log_df(session, *requests)
    existing_summary_df = summarise(
        create_log_df(session, request(0, None), *requests[:10])
    )
    log = copy_log(log_df, warehouse.table("log"))
    summary = copy_summary(existing_summary_df, warehouse.table("summary"))
    return log, summary, summarise(summarise(log_df).union(existing_summary_df))


def test_large_rotation_shuffles_each_request_once(tables, event_log):
    log, summary, expected_df = tables
    rotate(log, summary, march(3))
    assert count_shuffled_records(event_log()) < 1.3 * 2000
    assert_same_rows(summary.read().select(SUMMARY_SCHEMA.names), expected_df)
    assert count_rows_per_day(summary.files()) == {
        None: 1,
        "2024-03-01": 1,
        "2024-03-02": 1,
    }
    assert log.read().isEmpty()


def test_large_rotation_recovers_from_crash_during_partition_overwrite(
    tables, monkeypatch
):
    log, summary, expected_df = tables

    def drop_partition_and_crash(*_) -> None:
        summary.drop_days(["2024-03-01"])
        raise SimulatedCrash

    with monkeypatch.context() as patcher, pytest.raises(SimulatedCrash):
        patcher.setattr(summary, "concatenate_days", drop_partition_and_crash)
        rotate(log, summary, march(3))
    rotate(log, summary, march(3))
    assert_same_rows(summary.read().select(SUMMARY_SCHEMA.names), expected_df)
    assert log.read().isEmpty()
