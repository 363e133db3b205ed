"""Streaming jobs count each row exactly once, regardless of batch order or crash point."""

import gzip

import pytest

from cachetally.jobs.command_rotation import build_rotation_report
from cachetally.jobs.compaction import compact
from cachetally.jobs.fleet import compute_fleet_totals
from cachetally.jobs.ingest import ingest_lines
from cachetally.jobs.log_table import open_log, get_quarantine_table
from cachetally.jobs.rotation import rotate
from cachetally.plans.ingest import PARSE_RAW_LINES_SQL
from cachetally.plans.live import STREAM_ROTATE_ON_COMMAND_SQL, STREAM_USER_SESSIONS_SQL
from cachetally.schema import (
    FEED_LINES_SCHEMA,
    LOG_SCHEMA,
    PROXY_SETTINGS_SCHEMA,
    REQUEST_COLUMNS,
    SUMMARY_SCHEMA,
    MissingColumnsError,
)
from cachetally.scratch import new_scratch_path
from cachetally.sources.datasets import access_log, raw_lines, stream_parquet
from cachetally.sources.warehouse import Warehouse
from cachetally.streaming import ingest, live_tables, reports, sessions
from cachetally.streaming.replay import replay
from cachetally.streaming.system import LiveReports, start_logger_with_reports
from tests.building import (
    SECONDS_PER_DAY,
    START_EPOCH,
    create_feed_df,
    frame,
    line,
    create_log_df,
    march,
    request,
    build_stock_line,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.live_job import LiveJob


def test_ingest_stores_or_quarantines_each_line_once(spark):
    job = LiveJob(spark, ingest.start_ingest, FEED_LINES_SCHEMA)
    batch_count = job.run_with_every_stop(
        lambda n: create_feed_df(spark, line(), "L", first_id=-10 * n)
    )
    expected = [(n, -10 * n) for n in range(1, batch_count + 1)]
    assert_same_rows(job.table.read().select("id", "line_id"), expected)
    assert get_quarantine_table(job.table).read().count() == batch_count


def test_ids_stay_unique_when_batch_load_runs_between_micro_batches(
    spark, log, tmp_path
):
    query = ingest.start_folder_ingest(str(tmp_path), log, new_scratch_path(spark))
    try:
        ingest_lines(create_feed_df(spark, line()), log)
        (tmp_path / ".a.log").write_text(line())
        (tmp_path / ".a.log").rename(tmp_path / "a.log")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        log.read().select("id", "line_id", "line_no"), [(1, 1, None), (2, None, 1)]
    )


def test_ingest_validates_target_schema_before_starting(spark):
    job = LiveJob(spark, ingest.start_ingest, FEED_LINES_SCHEMA).deliver(
        create_feed_df(spark, line())
    )
    job.table.ensure(LOG_SCHEMA[:-1])
    with pytest.raises(MissingColumnsError):
        job.run()


def test_resent_lines_are_deduplicated_by_proxy_and_text(spark):
    job = LiveJob(spark, ingest.start_ingest_without_resent, FEED_LINES_SCHEMA)
    job.deliver(create_feed_df(spark, line(), line(), "L")).run()
    resent_df = create_feed_df(spark, line(), line() + " ", "L", first_id=4)
    job.deliver(
        resent_df.union(create_feed_df(spark, line(), first_id=7, proxy="south"))
    )
    assert job.stops(after_changes=2)
    assert_same_rows(job.run().select("line_id"), [(1,), (5,), (7,)])
    assert_same_rows(
        get_quarantine_table(job.table).read().select("line_id"), [(3,), (6,)]
    )


def test_rollup_counts_each_batch_once(spark):
    job = LiveJob(spark, reports.start_daily_rollup, FEED_LINES_SCHEMA)
    batch_count = job.run_with_every_stop(
        lambda n: create_feed_df(spark, line(), "L", first_id=10 * n)
    )
    totals_df = job.table.read().select("date_day", "n", "bytes")
    assert_same_rows(totals_df, [(march(1), batch_count, 100 * batch_count)])
    assert get_quarantine_table(job.table).read().count() == batch_count


def test_rollup_has_one_row_per_key_before_during_and_after_merge(spark, monkeypatch):
    monkeypatch.setattr(live_tables, "BATCHES_PER_MERGE", 3)
    job = LiveJob(spark, reports.start_daily_rollup, FEED_LINES_SCHEMA)
    for batch_count, stored_row_count in enumerate([2, 4, 2, 4], 1):
        job.deliver(create_feed_df(spark, line(), line(request_url="-")))
        assert job.stops(after_changes=4) == (batch_count == 3)
        summary_df = job.run()
        assert sorted(summary_df.columns) == sorted(SUMMARY_SCHEMA.names)
        assert_same_rows(
            summary_df.select("request_url", "n"),
            [("a.example", batch_count), (None, batch_count)],
        )
        assert job.table.companion("parts").read().count() == stored_row_count

    reopened_warehouse = Warehouse(
        spark, f"{job.table.warehouse.database}_2", job.table.warehouse.folder.uri
    )
    assert_same_rows(reopened_warehouse.table(job.table.name).read(), summary_df)


def test_partially_written_batch_is_completed_on_restart(spark):
    job = LiveJob(spark, reports.start_daily_rollup, FEED_LINES_SCHEMA)
    assert job.deliver(
        create_feed_df(
            spark, line(request_url="-"), line(START_EPOCH + SECONDS_PER_DAY)
        )
    ).stops(after_changes=2)
    job.table.companion("parts").drop_days(["2024-03-02"])
    assert job.table.read().count() == 1
    assert_same_rows(job.run().select("date_day", "n"), [(march(1), 1), (march(2), 1)])


def test_downstream_reports_survive_crash_compaction_and_rotation(spark):
    job = LiveJob(spark, start_logger_with_reports, FEED_LINES_SCHEMA, busy_requests=1)
    job.deliver(
        create_feed_df(
            spark, line(request_status="TCP_HIT"), line(START_EPOCH + SECONDS_PER_DAY)
        )
    ).run()
    # The line is stored, but its row is purged before any report has processed it.
    assert job.deliver(create_feed_df(spark, line(START_EPOCH + 5), first_id=3)).stops(
        after_changes=1
    )
    assert compact(job.table) == ["2024-03-01"]
    rotate(job.table, job.table.warehouse.table("summary"), march(2))
    assert_same_rows(job.run().select("id"), [(2,)])

    ratios_df, domains_df, sessions_df, last_queries_df = (
        table.read() for table in LiveReports.of(job.table)
    )
    assert_same_rows(ratios_df, [(march(1), 2, 50.0, 50.0), (march(2), 1, 0.0, 0.0)])
    assert_same_rows(domains_df, [("a.example", 2, 200, True, False, march(1))])
    assert_same_rows(
        sessions_df.select("session_end", "total_traffic"),
        [(START_EPOCH + 5, 200), (START_EPOCH + SECONDS_PER_DAY, 100)],
    )
    assert_same_rows(last_queries_df.select("id", "line_id"), [(1, 1), (2, 2), (3, 3)])


def test_stream_started_on_empty_partitioned_directory_keeps_columns_aligned(
    spark, warehouse, log
):
    stream_df = stream_parquet(
        spark, (warehouse.folder / open_log(log).name).uri, LOG_SCHEMA
    )
    query = reports.start_last_queries(
        stream_df, warehouse.table("last"), new_scratch_path(spark)
    )
    try:
        ingest_lines(create_feed_df(spark, line()), log)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(warehouse.table("last").read(), create_log_df(spark, request(1)))


@pytest.mark.parametrize(
    "changed", [("other", None), (None, "America/Lima")], ids=["table", "zone"]
)
def test_retried_fleet_batch_uses_original_settings(spark, changed):
    settings = [("north", None, None, None)]

    def read_settings():
        return frame(spark, settings, PROXY_SETTINGS_SCHEMA)

    def start_query(lines_df, table, checkpoint, **trigger):
        return ingest.start_fleet_ingest(
            lines_df, table.warehouse, checkpoint, read_settings, **trigger
        )

    job = LiveJob(spark, start_query, FEED_LINES_SCHEMA)
    assert job.deliver(create_feed_df(spark, line())).stops(after_changes=2)
    assert job.table.read().count() == 1
    settings[0] = ("north", *changed, None)
    job.run()
    totals_df = compute_fleet_totals(job.table.warehouse, read_settings())
    assert_same_rows(totals_df, [("access_log", "north", march(1), 1, 100)])


def test_rotations_are_independent_of_arrival_order(spark, log, awkward_folder):
    lines_df = raw_lines(spark, awkward_folder).selectExpr(
        "*", "hash(line_id) AS arrival"
    )
    replay(lines_df, "arrival", ingest.start_rotating_ingest, log, batches=3)
    assert_matches_sql(
        build_rotation_report(log), STREAM_ROTATE_ON_COMMAND_SQL, awkward_folder
    )


def test_hit_ratios_count_each_batch_once(spark):
    job = LiveJob(spark, reports.start_hit_ratios, LOG_SCHEMA)
    log_df = create_log_df(
        spark, request(1, reply_size=300), request(2, request_status="TCP_HIT")
    )
    batch_count = job.run_with_every_stop(lambda _: log_df)
    assert_same_rows(job.table.read(), [(march(1), 2 * batch_count, 50.0, 25.0)])


def test_busy_domain_includes_earlier_rows_and_is_removed_below_threshold(spark):
    job = LiveJob(
        spark, reports.start_busy_domains, LOG_SCHEMA, busy_requests=3, busy_bytes=150
    )
    assert job.deliver(create_log_df(spark, request(1, None))).run().isEmpty()
    job.deliver(create_log_df(spark, request(2, None)))
    assert job.stops(after_changes=2)
    assert_same_rows(job.run(), [("a.example", 2, 200, False, True, None)])
    assert (
        job.deliver(create_log_df(spark, request(3, None, reply_size=-50)))
        .run()
        .isEmpty()
    )


def test_last_queries_handle_crashes_and_out_of_order_batches(spark):
    job = LiveJob(spark, reports.start_last_queries, LOG_SCHEMA, limit=3)
    job.run_with_every_stop(
        lambda n: create_log_df(spark, request(100 - n), request(n))
    )
    assert_same_rows(job.table.read().select("id"), [(99,), (98,), (97,)])


def test_very_late_line_is_counted_in_all_three_sliding_windows(spark):
    job = LiveJob(spark, reports.start_proxy_load, FEED_LINES_SCHEMA)
    job.deliver(create_feed_df(spark, line("299.999"), line())).run()
    job.deliver(create_feed_df(spark, line(300), first_id=3))
    assert job.stops(after_changes=2)
    windows_df = (
        job.run().filter("window_start < 1000").select("window_start", "total_requests")
    )
    assert_same_rows(windows_df, [(-600, 1), (-300, 2), (0, 2), (300, 1)])


def test_late_row_merges_two_sessions_across_midnight(spark):
    job = LiveJob(spark, sessions.start_user_sessions, LOG_SCHEMA)
    initial_df = create_log_df(
        spark, request(1, START_EPOCH - 1800), request(2, START_EPOCH + 1800)
    )
    assert job.deliver(initial_df).run().count() == 2
    job.deliver(create_log_df(spark, request(3, START_EPOCH)))
    assert job.stops(after_changes=2)
    assert_same_rows(
        job.run().drop("date_day"),
        [("ann", START_EPOCH - 1800, START_EPOCH + 1800, 3, 300)],
    )


def test_late_row_merges_into_session_ending_days_later(spark):
    job = LiveJob(spark, sessions.start_user_sessions, LOG_SCHEMA)
    timestamps = range(START_EPOCH, START_EPOCH + 4 * SECONDS_PER_DAY + 1, 1800)
    job.deliver(
        create_log_df(
            spark, *[request(id, timestamp) for id, timestamp in enumerate(timestamps)]
        )
    ).run()
    sessions_df = job.deliver(
        create_log_df(spark, request(-1, START_EPOCH + SECONDS_PER_DAY + 9000))
    ).run()
    assert_same_rows(
        sessions_df.select("session_start", "total_requests"),
        [(START_EPOCH, len(timestamps) + 1)],
    )


def test_sessions_are_independent_of_arrival_order(spark, warehouse, awkward_folder):
    table = warehouse.table("sessions")
    log_df = access_log(spark, awkward_folder).selectExpr("*", "hash(id) AS arrival")
    replay(log_df, "arrival", sessions.start_user_sessions, table, batches=4)
    assert_matches_sql(
        table.read().drop("date_day"), STREAM_USER_SESSIONS_SQL, awkward_folder
    )


@pytest.mark.parametrize(
    ("layout", "text"), [("command", line()), ("stock", build_stock_line())]
)
def test_new_files_are_loaded_incrementally(spark, log, tmp_path, layout, text):
    checkpoint = new_scratch_path(spark)

    def load():
        ingest.load_new_files(str(tmp_path), log, checkpoint, layout=layout)
        return log.read().selectExpr(
            "id", "substring_index(file_name, '/', -1)", "line_no"
        )

    (tmp_path / "b.log").write_text(f"{text}\r\nL cut off\n{text}")
    first_file_rows = [(1, "b.log", 1), (2, "b.log", 3)]
    assert_same_rows(load(), first_file_rows)
    (tmp_path / "a.log.gz").write_bytes(gzip.compress(text.encode()))
    assert log.warehouse.stops(load, after_changes=1)
    for _ in range(2):
        assert_same_rows(load(), [*first_file_rows, (3, "a.log.gz", 1)])
    assert_same_rows(
        get_quarantine_table(log).read().select("line_no", "line"), [(2, "L cut off")]
    )


def test_dataset_loaded_from_text_files_matches_reference_sql(spark, log, data_root):
    data_dir = str(data_root / "sf0.01")
    input_dir = new_scratch_path(spark)
    checkpoint = new_scratch_path(spark)
    for batch_filter in ("hash(line_id) < 0", "hash(line_id) >= 0"):
        raw_lines(spark, data_dir).filter(batch_filter).select("line").write.mode(
            "append"
        ).text(input_dir)
        ingest.load_new_files(input_dir, log, checkpoint)
    expected_sql = f"SELECT * EXCLUDE (line_id, proxy) FROM ({PARSE_RAW_LINES_SQL})"
    assert_matches_sql(log.read().select(REQUEST_COLUMNS), expected_sql, data_dir)
