"""Tests for batch ingestion: ID assignment, quarantine, target validation and idempotency.

The malformed lines are synthetic.
"""

import logging
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cachetally.jobs.backfill import backfill
from cachetally.jobs.conversion import copy_log
from cachetally.jobs.fleet import ingest_fleet
from cachetally.jobs.ingest import LoadReport, import_stock_lines, ingest_lines
from cachetally.jobs.log_table import get_quarantine_table
from cachetally.jobs.recovery import recover_rejected
from cachetally.jobs.rotation import rotate
from cachetally.schema import LOG_SCHEMA, PROXY_SETTINGS_SCHEMA, MissingColumnsError
from tests.building import (
    SECONDS_PER_DAY,
    START_EPOCH,
    create_feed_df,
    create_file_lines_df,
    frame,
    line,
    create_log_df,
    march,
    request,
    build_stock_line,
)
from tests.comparing import assert_same_rows
from tests.stopping import check_crash_recovery

_LINES = [line(), "R", "L cut off", line(START_EPOCH + SECONDS_PER_DAY), line()]


def test_incremental_ingest_appends_only_new_lines(spark, log):
    assert ingest_lines(create_feed_df(spark, *_LINES), log) == LoadReport(3, 0, 1, 1)
    assert ingest_lines(create_feed_df(spark, *_LINES, line(), "L"), log) == LoadReport(
        1, 3, 2, 1
    )
    assert_same_rows(
        log.read().select("id", "line_id"), [(1, 1), (2, 4), (3, 5), (4, 6)]
    )
    rejected = [(3, "north", "L cut off", 2, "arity"), (7, "north", "L", 0, "arity")]
    assert_same_rows(get_quarantine_table(log).read(), rejected)


def test_ingest_recovers_from_crash_after_any_write(spark):
    def setup(warehouse):
        log = warehouse.table("log")

        def verify():
            assert_same_rows(
                log.read().select("id", "line_id"), [(1, 1), (2, 4), (3, 5)]
            )
            assert get_quarantine_table(log).read().count() == 1

        return lambda: ingest_lines(create_feed_df(spark, *_LINES), log), verify

    check_crash_recovery(spark, setup)


def test_rerun_completes_partial_write(spark, log):
    ingest_lines(create_feed_df(spark, *_LINES), log)
    log.drop_days(["2024-03-02"])
    assert ingest_lines(create_feed_df(spark, *_LINES), log).stored == 1
    assert_same_rows(log.read().select("id", "line_id"), [(1, 1), (3, 5), (4, 4)])


def test_rerun_does_not_duplicate_rows_in_unregistered_partition(spark, log):
    ingest_lines(create_feed_df(spark, line()), log)
    unregistered_df = log.read().withColumns(
        {"id": F.expr("2L"), "line_id": F.expr("2L")}
    )
    unregistered_df = unregistered_df.withColumn(
        "time_since_epoch", F.lit(START_EPOCH + SECONDS_PER_DAY).cast("decimal(15,3)")
    )
    partition_dir = log.warehouse.folder / log.name / "date_day=2024-03-02"
    unregistered_df.drop("date_day").write.parquet(partition_dir.uri)

    assert (
        ingest_lines(
            create_feed_df(spark, line(), line(START_EPOCH + SECONDS_PER_DAY)), log
        ).already_stored
        == 2
    )
    assert_same_rows(log.read().select("id"), [(1,), (2,)])


def test_ingest_preserves_extra_columns_and_externally_written_rows(spark, log):
    existing_df = create_log_df(spark, request(2**40)).selectExpr(
        "'kept' AS remark", *reversed(LOG_SCHEMA.names)
    )
    existing_df.write.saveAsTable(log.full_name)
    ingest_lines(create_feed_df(spark, line(username="bo")), log)
    assert_same_rows(
        log.read().select("id", "username", "remark"),
        [(2**40, "ann", "kept"), (2**40 + 1, "bo", None)],
    )


def test_ingest_detects_new_ids_without_reading_old_files(spark, log):
    ingest_lines(create_feed_df(spark, line()), log)
    # Corrupt the old file so that any attempt to read it fails.
    old_file = Path(log.files().first().path.removeprefix("file:"))
    old_file.write_text("no longer Parquet")
    log.append(create_log_df(spark, request(50, START_EPOCH + SECONDS_PER_DAY)))
    # Backdate the new file's mtime to simulate a restore from backup.
    for file in log.files().collect():
        os.utime(file.path.removeprefix("file:"), (START_EPOCH, START_EPOCH))

    ingest_lines(
        create_feed_df(spark, line(START_EPOCH + SECONDS_PER_DAY), first_id=2), log
    )
    assert_same_rows(
        log.read().filter("date_day = '2024-03-02'").select("id"), [(50,), (51,)]
    )


def test_ingest_writes_nothing_if_target_is_missing_column(spark, log):
    create_log_df(spark, request(1)).drop("mime_type").write.saveAsTable(log.full_name)
    with pytest.raises(MissingColumnsError, match="mime_type"):
        ingest_lines(create_feed_df(spark, *_LINES), log)
    assert (log.read().count(), len(log.schema)) == (1, len(LOG_SCHEMA) - 1)
    assert not get_quarantine_table(log).exists()


def test_ingest_enforces_single_time_zone_per_table(spark, log):
    ingest_lines(
        create_feed_df(spark, line(START_EPOCH + SECONDS_PER_DAY)), log, "America/Lima"
    )
    assert_same_rows(
        log.read().select("date_day", "date_time"), [(march(1), "19:00:00")]
    )
    with pytest.raises(ValueError, match="counts days in America/Lima"):
        ingest_lines(create_feed_df(spark, line(), first_id=2), log, "UTC")


def test_import_deduplicates_redelivered_file(spark, log):
    file_df = create_file_lines_df(
        spark, "a.log", build_stock_line(), build_stock_line(), "cut off"
    )
    import_stock_lines(file_df.union(file_df), log)
    import_stock_lines(
        file_df.union(create_file_lines_df(spark, "b.log", build_stock_line())), log
    )
    expected = [(1, "a.log", 1), (2, "a.log", 2), (3, "b.log", 1)]
    assert_same_rows(log.read().select("id", "file_name", "line_no"), expected)
    assert_same_rows(
        get_quarantine_table(log).read(), [("a.log", 3, "cut off", 2, "arity")]
    )


def test_backfill_inserts_missing_occurrences_of_identical_requests_once(spark, log):
    existing_df = create_log_df(
        spark, request(7), request(9, date_day=None), request(8, request_url=None)
    )
    copy_log(existing_df, log)
    lines_df = create_file_lines_df(
        spark,
        "a.log",
        *[build_stock_line()] * 300,
        build_stock_line(request_url="-"),
        "bad"
    )

    inserted_df = backfill(lines_df, log).select("id", "line_no")
    assert_same_rows(inserted_df, enumerate(range(3, 301), 10))
    assert backfill(lines_df, log).isEmpty()
    assert_same_rows(log.read().filter("id < 10").select(LOG_SCHEMA.names), existing_df)
    assert get_quarantine_table(log).read().count() == 1


def test_backfill_quarantines_lines_for_rotated_partitions(spark, warehouse, log):
    lines_df = create_file_lines_df(
        spark,
        "a.log",
        build_stock_line(START_EPOCH + 1),
        build_stock_line(),
        build_stock_line(START_EPOCH + SECONDS_PER_DAY),
    )
    backfill(
        lines_df.filter("line_no = 1"), copy_log(create_log_df(spark, request(5)), log)
    )
    rotate(log, warehouse.table("summary"), march(2))
    assert_same_rows(backfill(lines_df, log).select("id", "date_day"), [(7, march(2))])
    assert_same_rows(
        get_quarantine_table(log).read(),
        [("a.log", 2, build_stock_line(), 10, "rotated")],
    )


def test_rejected_line_for_rotated_partition_is_recovered_once(spark, warehouse, log):
    ingest_lines(create_feed_df(spark, line(), "L" + build_stock_line()), log)
    for expected_count in (1, 0):
        rotate(log, warehouse.table("summary"), march(2))
        assert recover_rejected(log) == expected_count
    assert warehouse.table("summary").read().first().n == 2


def test_recovery_is_idempotent_and_skips_ambiguous_lines(spark, log):
    charset_line = line(mime_type="text/html; charset=utf-8")
    ambiguous_lines = [
        line(username="ann lee"),
        line(mime_type=""),
        line(reply_size="-"),
    ]
    ingest_lines(
        create_feed_df(spark, "L" + build_stock_line(), charset_line, *ambiguous_lines),
        log,
    )
    assert [recover_rejected(log), recover_rejected(log)] == [2, 0]
    assert_same_rows(
        log.read().select("line_id", "http_status_code", "mime_type"),
        [(1, "200", "text/html"), (2, "200", "text/html;charset=utf-8")],
    )


def test_fleet_ingest_applies_settings_and_warns_on_defaults(spark, warehouse, caplog):
    settings = [
        ("north", "branch", "America/Lima", True),
        ("south", "", "Local/Office", False),
    ]
    raw_lines = [
        line(START_EPOCH + SECONDS_PER_DAY),
        line(request_status="TCP_DENIED", http_status_code="407"),
        "L",
    ]
    lines_df = create_feed_df(spark, *raw_lines).union(
        create_feed_df(spark, *raw_lines, first_id=10, proxy="south")
    )
    lines_df = lines_df.union(create_feed_df(spark, line(), first_id=20, proxy="west"))

    with caplog.at_level(logging.WARNING, "cachetally"):
        targets = ingest_fleet(
            lines_df, frame(spark, settings, PROXY_SETTINGS_SCHEMA), warehouse
        )
    assert sorted(caplog.messages) == [
        "proxy 'south': no usable table_name; using 'access_log'",
        "proxy 'south': no usable time_zone; using 'UTC'",
        "unlisted proxies (1): no usable skip_auth_challenges; using False",
        "unlisted proxies (1): no usable table_name; using 'access_log'",
        "unlisted proxies (1): no usable time_zone; using 'UTC'",
    ]
    actual = {
        name: log.read().select("id", "line_id", "date_day")
        for name, log in targets.items()
    }
    assert_same_rows(actual["branch"], [(1, 1, march(1))])
    default_table_rows = [(1, 10, march(2)), (2, 11, march(1)), (3, 20, march(1))]
    assert_same_rows(actual["access_log"], default_table_rows)
    assert get_quarantine_table(targets["access_log"]).read().count() == 2


def test_fleet_ingest_writes_nothing_if_any_target_is_missing_column(
    spark, warehouse, log
):
    warehouse.table("branch").ensure(LOG_SCHEMA[:3])
    settings_df = frame(spark, [("south", "branch", None, None)], PROXY_SETTINGS_SCHEMA)
    lines_df = create_feed_df(spark, line()).union(
        create_feed_df(spark, line(), first_id=2, proxy="south")
    )
    with pytest.raises(MissingColumnsError):
        ingest_fleet(lines_df, settings_df, warehouse)
    assert log.read().isEmpty()
