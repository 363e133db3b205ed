"""Test that compacting a daily partition uses bounded memory regardless of rows per file."""

from cachetally.jobs.compaction import compact
from cachetally.jobs.log_table import open_log
from cachetally.schema import LOG_SCHEMA
from cachetally.session import clone_session
from cachetally.sources import days
from tests.building import SECONDS_PER_DAY, START_EPOCH, create_log_df, request
from tests.comparing import assert_same_rows
from tests.costs import get_task_metrics


def test_large_partitions_are_sorted_in_chunks_into_one_file(
    spark, log, event_log, monkeypatch
):
    monkeypatch.setattr(days, "ROWS_PER_SORT", 1000, raising=False)
    day_offsets = [0] * 3000 + [1] * 1500 + [2] * 30 + [3] * 30
    log_df = create_log_df(
        spark,
        *[
            request(n, START_EPOCH + day * SECONDS_PER_DAY)
            for n, day in enumerate(day_offsets)
        ],
    )
    for batch in range(5):
        open_log(log).append(log_df.filter(f"id % 5 = {batch}"))
    original_conf = spark.conf.getAll

    compacted_days = compact(log)

    sort_tasks = [
        task for task in get_task_metrics(event_log()) if task["Peak Execution Memory"]
    ]
    assert max(task["Output Metrics"]["Records Written"] for task in sort_tasks) < 1200
    assert days.count_rows_per_day(log.files()) == {
        **dict.fromkeys(compacted_days, 1),
        "2024-03-04": 5,
    }
    assert_same_rows(spark.table(log.full_name).select(LOG_SCHEMA.names), log_df)
    assert spark.conf.getAll == original_conf


def test_cloned_session_inherits_parent_config(spark):
    parent = spark.newSession()
    parent.conf.set("parquet.block.size", "4096")
    # Set a core config that can't be copied, as a builder does when it reuses a session.
    parent.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    parent.conf.set("spark.executor.memory", "2g")
    parent.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")
    assert clone_session(parent, {}).conf.get("parquet.block.size") == "4096"
