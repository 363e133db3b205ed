"""Rotation, compaction, refresh and publishing never lose or duplicate rows, even after a crash."""

from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cachetally.jobs.command_rotation import rotate_on_commands, rotations_of
from cachetally.jobs.compaction import compact, get_daily_storage_stats
from cachetally.jobs.conversion import copy_log, copy_summary, migrate_full_urls
from cachetally.jobs.daily_totals import refresh_daily_totals, initialise_daily_totals
from cachetally.jobs.ingest import ingest_lines
from cachetally.jobs.log_table import open_log, get_quarantine_table
from cachetally.jobs.publishing import publish_standard_reports, aggregate_by_grain
from cachetally.jobs.rotation import read_log_and_summary, rotate, write_rollup
from cachetally.operators.rollup import summarise
from cachetally.plans.upkeep import REFRESH_CHANGED_DAYS_SQL
from cachetally.reports.quality import audit_stored_rows
from cachetally.reports.standard import reports_by_grain, standard_reports
from cachetally.schema import LOG_SCHEMA, MissingColumnsError
from cachetally.sources.datasets import access_log, raw_lines
from cachetally.sources.days import count_rows_per_day
from tests.building import (
    SECONDS_PER_DAY,
    START_EPOCH,
    create_feed_df,
    line,
    create_log_df,
    march,
    request,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import SimulatedCrash, check_crash_recovery


def _create_three_day_log(spark, first_id=1):
    """Create a log DataFrame with one request per day for March 1-3 and one with a null date."""
    timestamps = [
        START_EPOCH,
        START_EPOCH + SECONDS_PER_DAY,
        START_EPOCH + 2 * SECONDS_PER_DAY,
        None,
    ]
    return create_log_df(
        spark,
        *[request(id, timestamp) for id, timestamp in enumerate(timestamps, first_id)],
    )


def _get_file_paths(table, predicate="true") -> set[str]:
    return {row.path for row in table.files().filter(predicate).collect()}


def test_rotation_can_be_retried_after_any_crash(spark):
    def prepare(warehouse):
        log = copy_log(_create_three_day_log(spark), warehouse.table("log"))
        summary = write_rollup(
            create_log_df(spark, request(0)), warehouse.table("summary")
        )

        def check():
            totals_df = summary.read().select("date_day", "n", "bytes")
            assert_same_rows(totals_df, [(march(1), 2, 200), (march(2), 1, 100)])
            assert_same_rows(log.read().select("id"), [(3,), (4,)])
            assert_same_rows(log.files().select("date_day"), [(march(3),), (None,)])

        return lambda: rotate(log, summary, march(3)), check

    check_crash_recovery(spark, prepare)


def test_row_ingested_after_interrupted_rotation_is_counted_once(spark, warehouse, log):
    summary = warehouse.table("summary")
    copy_log(_create_three_day_log(spark), log)
    with patch.object(log, "drop_days", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        rotate(log, summary, march(2))
    assert (summary.read().count(), log.read().count()) == (1, 4)
    with pytest.raises(RuntimeError, match="a job is changing"):
        read_log_and_summary(log, summary)

    ingest_lines(create_feed_df(spark, line()), log)
    rotate(log, summary, march(3))
    assert_same_rows(
        summary.read().select("date_day", "n"), [(march(1), 2), (march(2), 1)]
    )


def test_late_rows_merge_into_rotated_day_and_ids_are_not_reused(spark, warehouse, log):
    summary = warehouse.table("summary")
    rotate(copy_log(create_log_df(spark, request(5)), log), summary, march(2))
    ingest_lines(create_feed_df(spark, line()), log)
    assert log.read().first().id == 6
    rotate(log, summary, march(2))
    assert_same_rows(summary.read().select("date_day", "n"), [(march(1), 2)])
    with pytest.raises(ValueError, match="only record of purged rows"):
        write_rollup(create_log_df(spark, request(7)), summary)


def test_rotation_merges_duplicate_keys_in_partitions_without_new_rows(
    spark, warehouse, log
):
    existing_df = summarise(
        create_log_df(
            spark, request(1, START_EPOCH - SECONDS_PER_DAY), request(2, None)
        )
    )
    summary = copy_summary(existing_df.union(existing_df), warehouse.table("summary"))
    assert summary.read().count() == 4
    rotate(open_log(log), summary, march(1))
    assert_same_rows(summary.read().select("n", "bytes"), [(2, 200)] * 2)
    files = _get_file_paths(summary)
    rotate(log, summary, march(1))
    assert _get_file_paths(summary) == files


def test_maintenance_fails_on_missing_table_instead_of_creating_it(warehouse, log):
    for job in (
        lambda: rotate(log, warehouse.table("summary"), march(2)),
        lambda: compact(log),
    ):
        with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
            job()


def test_rollup_overwrites_only_partitions_present_in_input(spark, warehouse):
    rollup = write_rollup(_create_three_day_log(spark), warehouse.table("rollup"))
    write_rollup(
        create_log_df(spark, request(1), request(5), request(6, None, reply_size=None)),
        rollup,
    )
    assert_same_rows(
        rollup.read().select("date_day", "n", "bytes"),
        [(march(1), 2, 200), (march(2), 1, 100), (march(3), 1, 100), (None, 1, None)],
    )


def test_rotate_command_includes_earlier_loads_after_any_crash(spark):
    earlier_df = create_feed_df(spark, line(), line(START_EPOCH + SECONDS_PER_DAY))
    earlier_df = earlier_df.union(
        create_feed_df(spark, line(), first_id=3, proxy="south")
    )
    later_df = create_feed_df(spark, line(), "R", "R", line(), first_id=4)

    def prepare(warehouse):
        detail = warehouse.table("detail")
        rotate_on_commands(earlier_df, detail)

        def check():
            assert_same_rows(
                rotations_of(detail)
                .read()
                .select("rotation_id", "date_day", "total_requests"),
                [(5, march(1), 2), (5, march(2), 1)],
            )
            assert_same_rows(
                detail.read().select("id", "proxy"), [(3, "south"), (7, "north")]
            )

        return lambda: rotate_on_commands(later_df, detail), check

    check_crash_recovery(spark, prepare)


def test_late_line_merges_into_its_rotation_and_late_command_splits_it(spark, log):
    def load(**lines: str):
        for name, text in lines.items():
            rotate_on_commands(create_feed_df(spark, text, first_id=int(name[2:])), log)
        return rotations_of(log).read().select("rotation_id", "total_requests")

    initial_df = create_feed_df(spark, line(), "R", line(), first_id=5)
    rotate_on_commands(initial_df.union(initial_df), log)
    assert_same_rows(load(at1=line()), [(6, 2)])
    assert_same_rows(load(at3="R"), [(3, 1), (6, 1)])
    assert_same_rows(load(at1=line(), at7=line()), [(3, 1), (6, 1)])
    assert_same_rows(log.read().select("id"), [(7,)])
    assert get_quarantine_table(log).read().isEmpty()


def test_command_rotation_rejects_log_owned_by_another_job(spark, log):
    with pytest.raises(ValueError, match="another job"):
        rotate_on_commands(
            create_feed_df(spark, "R"), copy_log(_create_three_day_log(spark), log)
        )


def test_compaction_rewrites_only_closed_partitions_after_any_crash(spark):
    batch_dfs = [_create_three_day_log(spark), _create_three_day_log(spark, first_id=5)]
    open_partition_filter = "date_day IS NULL OR date_day = '2024-03-03'"

    def prepare(warehouse):
        log = open_log(warehouse.table("log"))
        for batch_df in batch_dfs:
            log.append(batch_df)
        open_partition_files = _get_file_paths(log, open_partition_filter)

        def check():
            assert_same_rows(
                log.read().select(LOG_SCHEMA.names), batch_dfs[0].union(batch_dfs[1])
            )
            assert _get_file_paths(log, open_partition_filter) == open_partition_files
            assert_same_rows(
                get_daily_storage_stats(log).select("date_day", "closed", "files"),
                [
                    (march(1), True, 1),
                    (march(2), True, 1),
                    (march(3), False, 2),
                    (None, False, 2),
                ],
            )

        return lambda: compact(log), check

    check_crash_recovery(spark, prepare)


def test_partition_is_recompacted_only_after_new_files_are_added(spark, log, data_root):
    log_df = access_log(spark, str(data_root / "sf0.01"))
    late_df = create_log_df(spark, request(-1, START_EPOCH + 5 * SECONDS_PER_DAY))
    for batch_df in (log_df.filter("hash(id) < 0"), log_df.filter("hash(id) >= 0")):
        open_log(log).append(batch_df)
    initial_file_counts = count_rows_per_day(log.files())
    assert "2024-03-06" in compact(log, file_bytes=1000)
    assert all(
        file_count <= initial_file_counts[day]
        for day, file_count in count_rows_per_day(log.files()).items()
    )
    assert compact(log) == []

    log.append(late_df)
    assert compact(log) == ["2024-03-06"]
    assert count_rows_per_day(log.files())["2024-03-06"] == 1
    assert_same_rows(log.read().select(LOG_SCHEMA.names), log_df.union(late_df))


def test_refresh_counts_every_line_regardless_of_arrival_order(
    spark, warehouse, awkward_folder
):
    report = initialise_daily_totals(
        access_log(spark, awkward_folder), warehouse.table("totals")
    )
    for batch_filter in ("hash(proxy) < 0", "hash(line_id) < 0", "true"):
        totals_df = refresh_daily_totals(
            raw_lines(spark, awkward_folder).filter(batch_filter), report
        )
    expected_sql = f"SELECT * EXCLUDE (action) FROM ({REFRESH_CHANGED_DAYS_SQL})"
    assert_matches_sql(totals_df.drop("action"), expected_sql, awkward_folder)


def test_refresh_can_be_retried_after_any_crash(spark):
    def prepare(warehouse):
        report = warehouse.table("totals")

        def check():
            assert_same_rows(report.read().select("total_requests"), [(2,)])

        return (
            lambda: refresh_daily_totals(create_feed_df(spark, line(), line()), report),
            check,
        )

    check_crash_recovery(spark, prepare)


def test_refresh_rewrites_only_affected_partitions_and_deduplicates_lines(
    spark, warehouse
):
    report = initialise_daily_totals(
        _create_three_day_log(spark), warehouse.table("totals")
    )
    unaffected_files = _get_file_paths(report, "NOT date_day <=> DATE '2024-03-01'")
    lines_df = create_feed_df(
        spark, line(), line(START_EPOCH + 3 * SECONDS_PER_DAY)
    ).union(create_feed_df(spark, line()))
    expected_totals = [
        (march(1), 2),
        (march(2), 1),
        (march(3), 1),
        (march(4), 1),
        (None, 1),
    ]

    for actions in (["updated", "kept", "kept", "inserted", "kept"], ["kept"] * 5):
        assert_same_rows(
            refresh_daily_totals(lines_df, report).select(
                "date_day", "total_requests", "action"
            ),
            [
                (*daily_total, action)
                for daily_total, action in zip(expected_totals, actions)
            ],
        )
    assert unaffected_files < _get_file_paths(report)


def test_republishing_overwrites_all_27_reports(spark, warehouse):
    hits_df = create_log_df(
        spark, *[request(id, request_status="TCP_HIT") for id in (8, 9)]
    )
    publish_standard_reports(hits_df, warehouse, busy_requests=1, busy_bytes=199)
    assert spark.table("most_requested_domains_by_day").count() == 1
    assert spark.table("highest_traffic_domains_by_day").count() == 1

    log_df = _create_three_day_log(spark).union(hits_df)
    assert len(publish_standard_reports(log_df, warehouse)) == 27
    for name, build_report in standard_reports().items():
        assert_same_rows(spark.sql(f"SELECT * FROM {name}"), build_report(log_df))


def test_all_report_grains_are_aggregated_in_single_scan(spark):
    log_df = _create_three_day_log(spark)
    scan_observation = Observation()
    summaries = aggregate_by_grain(
        log_df.observe(scan_observation, F.count("*").alias("rows")), reports_by_grain()
    )
    assert scan_observation.get == {"rows": 4}
    for grain, summary_df in summaries.items():
        assert summary_df.inputFiles() == summaries[min(summaries)].inputFiles() != []
        assert_same_rows(summary_df, summarise(log_df, grain))


def test_conversion_rejects_non_empty_target_table(spark, log):
    copy_log(_create_three_day_log(spark), log)
    with pytest.raises(ValueError, match="already holds rows"):
        migrate_full_urls(_create_three_day_log(spark), log)


def test_jobs_reject_log_with_missing_column(spark, warehouse, log):
    missing_column_df = _create_three_day_log(spark).drop("hier_status")
    for job in (
        lambda: migrate_full_urls(missing_column_df, log),
        lambda: publish_standard_reports(missing_column_df, warehouse),
        lambda: audit_stored_rows(missing_column_df),
    ):
        with pytest.raises(MissingColumnsError, match="hier_status"):
            job()
    assert warehouse.attach_tables() == []
