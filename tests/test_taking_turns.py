"""Ingestion and maintenance jobs can run concurrently and crash at any point without data loss."""

import os
import time
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial
from unittest.mock import patch

import pytest

from cachetally.files import SharedPath
from cachetally.jobs.compaction import compact
from cachetally.jobs.ingest import import_stock_lines, ingest_lines
from cachetally.jobs.rotation import read_log_and_summary, rotate
from cachetally.operators.rollup import union_log_and_summary
from cachetally.schema import FEED_LINES_SCHEMA
from cachetally.scratch import new_scratch_path
from cachetally.sources.datasets import stream_parquet
from cachetally.sources.leases import Lease, LeaseLostError
from cachetally.streaming import ingest
from tests.building import (
    SECONDS_PER_DAY,
    START_EPOCH,
    create_feed_df,
    create_file_lines_df,
    line,
    create_log_df,
    march,
    request,
    build_stock_line,
)
from tests.comparing import assert_same_rows
from tests.stopping import SimulatedCrash, check_crash_recovery


def _count_requests(log, summary) -> int:
    return (
        union_log_and_summary(*read_log_and_summary(log, summary))
        .selectExpr("sum(n)")
        .first()[0]
    )


def test_lease_enforces_mutual_exclusion(spark, tmp_path):
    active_leases = []

    def acquire_repeatedly(_) -> None:
        lease = Lease(SharedPath(spark, str(tmp_path)))
        for _ in range(4):
            with lease:
                active_leases.append(lease)
                time.sleep(0.01)
                assert active_leases == [lease]
                active_leases.clear()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(acquire_repeatedly, range(4)))
    assert SharedPath(spark, str(tmp_path)).names() == ["holder"]


def test_stale_lease_ticket_is_skipped_but_not_deleted(spark, tmp_path):
    stale_ticket = tmp_path / "ticket-000000000001-dead"
    stale_ticket.touch()
    os.utime(stale_ticket, (START_EPOCH, START_EPOCH))
    first_lease, second_lease = (
        Lease(SharedPath(spark, str(tmp_path))) for _ in range(2)
    )
    undisturbed_flags = []
    for lease in (first_lease, first_lease, second_lease, first_lease):
        with lease:
            undisturbed_flags.append(lease.is_undisturbed)
    assert undisturbed_flags == [False, True, False, False] and stale_ticket.exists()


def test_write_fails_when_lease_has_expired(spark, warehouse):
    table = warehouse.table("numbers").ensure(spark.range(0).schema)
    with table.lease() as lease, patch.object(lease, "_expiry", 0), pytest.raises(
        LeaseLostError
    ):
        table.append(spark.range(3))


@pytest.mark.parametrize(
    ("job", "change"), [("rotate", "drop_days"), ("compact", "overwrite_days")]
)
def test_ingest_blocks_during_maintenance_and_loses_no_rows(
    spark, warehouse, log, job, change
):
    summary = warehouse.table("summary")
    for first_id in (1, 3):
        ingest_lines(
            create_feed_df(
                spark, line(), line(START_EPOCH + SECONDS_PER_DAY), first_id=first_id
            ),
            log,
        )
    maintenance_jobs = {
        "rotate": partial(rotate, log, summary, march(2)),
        "compact": partial(compact, log),
    }
    original_method = getattr(log, change)
    ingest_futures = []

    def submit_ingest_then_write(*args, **kwargs) -> None:
        ingest_futures.append(
            pool.submit(
                ingest_lines,
                create_feed_df(spark, line(), first_id=5),
                warehouse.table(log.name),
            )
        )
        assert not wait(ingest_futures, timeout=2).done
        original_method(*args, **kwargs)

    with ThreadPoolExecutor(1) as pool, patch.object(
        log, change, submit_ingest_then_write
    ):
        maintenance_jobs[job]()
    assert (ingest_futures[0].result().stored, _count_requests(log, summary)) == (1, 5)


def test_row_appended_directly_during_rotation_is_not_deleted(spark, warehouse, log):
    summary = warehouse.table("summary")
    ingest_lines(create_feed_df(spark, line()), log)
    write_summary = summary.overwrite_days

    def append_then_write_summary(*args, **kwargs) -> None:
        log.append(create_log_df(spark, request(9)))
        write_summary(*args, **kwargs)

    with patch.object(summary, "overwrite_days", append_then_write_summary):
        rotate(log, summary, march(2))
    assert_same_rows(log.read().select("id"), [(9,)])
    assert _count_requests(log, summary) == 2


def test_streaming_ingest_completes_interrupted_compaction_before_writing(
    spark, log, tmp_path
):
    for first_id in (1, 3):
        ingest_lines(
            create_feed_df(
                spark, line(), line(START_EPOCH + SECONDS_PER_DAY), first_id=first_id
            ),
            log,
        )
    query = ingest.start_folder_ingest(str(tmp_path), log, new_scratch_path(spark))
    try:
        with patch.object(
            log, "overwrite_days", side_effect=SimulatedCrash
        ), pytest.raises(SimulatedCrash):
            compact(log)
        (tmp_path / ".a.log").write_text(line())
        (tmp_path / ".a.log").rename(tmp_path / "a.log")
        query.processAllAvailable()
    finally:
        query.stop()
    compact(log)
    assert_same_rows(log.read().select("id"), zip(range(1, 6)))


@pytest.mark.parametrize(
    "start", [ingest.start_ingest, ingest.start_ingest_without_resent]
)
def test_rotation_and_restart_preserve_request_count_after_any_crash(spark, start):
    input_dir = new_scratch_path(spark)
    create_feed_df(spark, line(), line(START_EPOCH + SECONDS_PER_DAY)).coalesce(
        1
    ).write.parquet(input_dir)

    def prepare(warehouse):
        log, summary, checkpoint = *map(
            warehouse.table, ["log", "summary"]
        ), new_scratch_path(spark)

        def rotate_and_ingest():
            if log.exists():
                rotate(log, summary, march(2))
            stream_df = stream_parquet(spark, input_dir, FEED_LINES_SCHEMA)
            start(stream_df, log, checkpoint, availableNow=True).awaitTermination()

        def check():
            assert _count_requests(log, summary) == 2

        return rotate_and_ingest, check

    check_crash_recovery(spark, prepare)


def test_reloaded_lines_are_deduplicated_after_their_rows_are_purged(
    spark, warehouse, log
):
    loads = [
        (ingest_lines, create_feed_df(spark, line())),
        (import_stock_lines, create_file_lines_df(spark, "a", build_stock_line())),
    ]
    for load, lines_df in loads:
        load(lines_df, log)
        rotate(log, warehouse.table("summary"), march(2))
    assert [load(lines_df, log).already_stored for load, lines_df in loads] == [1, 1]
