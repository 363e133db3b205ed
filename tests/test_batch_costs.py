"""Test that a streaming job's I/O per micro-batch does not grow with the stored data."""

from functools import partial

from cachetally.schema import FEED_LINES_SCHEMA, LOG_SCHEMA, PROXY_SETTINGS_SCHEMA
from cachetally.session import run_concurrently
from cachetally.streaming import ingest, reports, sessions
from tests.building import (
    START_EPOCH,
    create_feed_df,
    frame,
    line,
    create_log_df,
    request,
)
from tests.live_job import LiveJob


def _count_io_records(events: list[dict], run_id: str) -> int:
    """Count the records read from and written to storage by one streaming query run."""
    jobs = [
        event
        for event in events
        if event.get("Properties", {}).get("spark.jobGroup.id") == run_id
    ]
    stages = {stage for job in jobs for stage in job["Stage IDs"]}
    task_metrics = [
        event.get("Task Metrics") for event in events if event.get("Stage ID") in stages
    ]
    return sum(
        metrics["Input Metrics"]["Records Read"]
        + metrics["Output Metrics"]["Records Written"]
        for metrics in task_metrics
        if metrics
    )


def _lines(spark, numbers: range, proxy: str):
    """Build one day's feed with a distinct user per line, plus a rotate command for "south"."""
    raw_lines = [line(START_EPOCH + 10 * n, username=n) for n in numbers] + ["R"] * (
        proxy == "south"
    )
    return create_feed_df(spark, *raw_lines, first_id=numbers.start, proxy=proxy)


def _create_requests_df(spark, numbers: range, _: str):
    return create_log_df(
        spark,
        *[
            request(n, START_EPOCH + 10 * n, username=str(n), request_url=str(n))
            for n in numbers
        ]
    )


def _start_fleet_ingest(lines, table, checkpoint, **trigger):
    load_empty_settings = partial(frame, table.spark, [], PROXY_SETTINGS_SCHEMA)
    return ingest.start_fleet_ingest(
        lines, table.warehouse, checkpoint, load_empty_settings, **trigger
    )


_JOBS = {
    "rotation on command": (ingest.start_rotating_ingest, FEED_LINES_SCHEMA, _lines),
    "without resent lines": (
        ingest.start_ingest_without_resent,
        FEED_LINES_SCHEMA,
        _lines,
    ),
    "fleet": (_start_fleet_ingest, FEED_LINES_SCHEMA, _lines),
    "summary": (reports.start_daily_rollup, FEED_LINES_SCHEMA, _lines),
    "proxy load": (reports.start_proxy_load, FEED_LINES_SCHEMA, _lines),
    "busy domains": (reports.start_busy_domains, LOG_SCHEMA, _create_requests_df),
    "sessions": (sessions.start_user_sessions, LOG_SCHEMA, _create_requests_df),
}


def test_small_batch_io_is_stable_with_10x_stored_rows(spark, event_log):
    def run_two_batches(case: tuple[str, int]) -> str:
        start_query, schema, create_batch = _JOBS[case[0]]
        job = LiveJob(spark, start_query, schema)
        job.deliver(create_batch(spark, range(case[1]), "north")).run()
        job.deliver(create_batch(spark, range(8000, 8010), "south")).run()
        return job.run_id

    run_ids = run_concurrently(
        spark, run_two_batches, [(name, size) for name in _JOBS for size in (500, 5000)]
    )
    events = event_log()
    for name in _JOBS:
        small_io, large_io = (
            _count_io_records(events, run_ids[name, size]) for size in (500, 5000)
        )
        assert 10 <= small_io < 500 and large_io <= 1.2 * small_io, name
