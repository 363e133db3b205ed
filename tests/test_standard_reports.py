"""The standard reports: nulls and zeros, order, thresholds, summaries and the shape of plans."""

import pytest

from cachetally.operators.cleaning import with_case_insensitive_collation
from cachetally.operators.rollup import sum_by, summarise
from cachetally.reports import standard
from cachetally.reports.catalogue import (
    REPORT_NAMES,
    covers_purged_rows,
    register_views,
    run_report,
)
from cachetally.schema import ADDRESS_COLUMN, USER_COLUMN
from cachetally.scratch import materialise
from cachetally.sources.datasets import access_log
from tests.building import create_log_df, march, request
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def nulls_and_zeros(spark):
    rows = [
        (march(1), "ann", "TCP_HIT", 100),
        (march(1), "bo", "TCP_MISS", 300),
        (march(1), None, "TCP_MEM_HIT", 100),
        (march(2), "ann", "TCP_MISS", 50),
        (march(3), "ann", "TCP_HIT", 0),
        (march(4), "ann", "TCP_DENIED", None),
        (march(5), "ann", "TCP_HIT_ABORTED", 10),
        (march(5), "bo", None, 10),
        (None, "ann", "TCP_HIT", 70),
    ]
    columns = ["date_day", "username", "request_status", "reply_size"]
    return create_log_df(
        spark, *[request(id, **dict(zip(columns, row))) for id, row in enumerate(rows)]
    )


def test_raw_ratios_are_null_without_hits_bytes_or_date(nulls_and_zeros):
    null_ratios = [(day, None, None) for day in (None, march(2), march(4), march(5))]
    expected = [(march(1), 200 / 3, 40), (march(3), 100, None), *null_ratios]
    assert_same_rows(standard.hit_ratios_by_day_raw(nulls_and_zeros), expected)
    zero_filled = [
        (day, request_ratio or 0.0, byte_ratio or 0.0)
        for day, request_ratio, byte_ratio in expected
    ]
    assert_same_rows(standard.hit_ratios_by_day(nulls_and_zeros), zero_filled)


def test_client_hit_ratio_uses_daily_total_as_denominator(nulls_and_zeros):
    ratios_df = standard.hit_ratios_by_day(nulls_and_zeros, USER_COLUMN).filter(
        "date_day = '2024-03-01'"
    )
    expected = [("ann", 100 / 3, 20.0), ("bo", 0, 0), (None, 0, 0)]
    assert_same_rows(ratios_df.drop("date_day"), expected)


def test_savings_exclude_days_without_hits_or_denials(nulls_and_zeros):
    expected = [
        (march(1), 500, 200, 40),
        (march(3), 0, 0, None),
        (march(4), None, None, None),
    ]
    assert_same_rows(standard.traffic_savings_by_day(nulls_and_zeros), expected)


def test_reports_are_sorted_with_nulls_first(nulls_and_zeros):
    rows = standard.total_traffic_by_day(nulls_and_zeros, USER_COLUMN).collect()
    expected_keys = [
        (None, "ann"),
        (march(1), None),
        (march(1), "ann"),
        (march(1), "bo"),
    ]
    assert [row[:2] for row in rows[:4]] == expected_keys
    assert [row.id for row in standard.last_queries(nulls_and_zeros, 3).collect()] == [
        8,
        7,
        6,
    ]


def test_thresholds_are_exclusive_and_ties_sort_by_name_ascending(spark):
    domains = ["c", "c", "c", "b", "b", None, None, "a", "a"]
    log_df = create_log_df(
        spark, *[request(id, request_url=name) for id, name in enumerate(domains)]
    )

    def collect_domains(report_df):
        return [row.request_url for row in report_df.collect()]

    assert collect_domains(
        standard.most_requested_domains_by_day(log_df, more_than=2)
    ) == ["c"]
    assert collect_domains(
        standard.highest_traffic_domains_by_day(log_df, more_than=200)
    ) == ["c"]
    assert collect_domains(standard.most_requested_domains(log_df, limit=3)) == [
        "c",
        None,
        "a",
    ]
    assert collect_domains(standard.highest_traffic_domains(log_df, limit=3)) == [
        "c",
        None,
        "a",
    ]


def test_reports_support_case_insensitive_collation(spark):
    log_df = create_log_df(
        spark,
        request(1, request_url="A.example", request_status="tcp_hit"),
        request(2, request_url="a.EXAMPLE", request_status="TCP_HIT"),
    )
    assert standard.hit_requests_by_day(log_df).first().hit_requests == 1
    assert (
        standard.hit_requests_by_day(with_case_insensitive_collation(log_df))
        .first()
        .hit_requests
        == 2
    )
    assert (
        standard.most_requested_domains(with_case_insensitive_collation(log_df))
        .first()
        .num_requests
        == 2
    )


@pytest.mark.parametrize("client", [ADDRESS_COLUMN, USER_COLUMN])
def test_per_client_metrics_sum_to_daily_totals(spark, awkward_folder, client):
    log_df = access_log(spark, awkward_folder).dropna(subset=client)
    for report in (
        standard.total_traffic_by_day,
        standard.hit_requests_by_day,
        standard.hit_traffic_by_day,
        standard.hit_ratios_by_day,
    ):
        assert_same_rows(
            sum_by(report(log_df, client).drop(client), ["date_day"]), report(log_df)
        )


def test_saved_traffic_is_hit_traffic_plus_denied_traffic(spark, awkward_folder):
    log_df = access_log(spark, awkward_folder)
    combined_df = standard.hit_traffic_by_day(log_df).union(
        standard.denied_traffic_by_day(log_df)
    )
    assert_same_rows(
        sum_by(combined_df, ["date_day"]), standard.denied_or_hit_traffic_by_day(log_df)
    )


def test_registers_all_27_reports_as_views(spark, nulls_and_zeros):
    assert len(register_views(nulls_and_zeros)) == 27
    busiest_day_df = spark.sql(
        "SELECT max_by(date_day, total_requests) FROM requests_by_day"
    )
    assert busiest_day_df.first()[0] == march(1)
    assert_same_rows(
        spark.table("_hit_ratios_by_day"), spark.table("hit_ratios_by_day_raw")
    )


@pytest.fixture(scope="module")
def partly_summarised(spark, awkward_folder):
    full_df = access_log(spark, awkward_folder)
    purge_predicate = "hash(id) < 0"
    return (
        full_df,
        full_df.filter(f"NOT {purge_predicate}"),
        materialise(summarise(full_df.filter(purge_predicate))),
    )


@pytest.mark.parametrize("name", list(filter(covers_purged_rows, REPORT_NAMES)))
def test_additive_reports_are_unchanged_after_partial_rollup(partly_summarised, name):
    full_df, retained_df, summary_df = partly_summarised
    assert_same_rows(
        run_report(name, retained_df, summary_df), run_report(name, full_df)
    )


@pytest.mark.parametrize(
    ("name", "scans", "expected_part"),
    [
        ("requests_by_day", 1, "ReadSchema: struct<date_day:date>"),
        ("hit_requests_by_day", 1, "StringEndsWith(request_status,HIT)"),
        ("hit_ratios_by_day", 1, "partial_sum"),
        ("traffic_savings_by_day", 1, "partial_sum"),
        ("most_requested_domains", 1, "TakeOrderedAndProject"),
        ("last_100_queries", 2, "ReadSchema: struct<id:bigint>"),
        ("daily_cache_overview", 1, "partial_sum"),
        ("top_domains_per_user", 1, "row_number(), 6, Partial"),
        ("hit_ratios_by_day_by_client_ipaddr", 1, "partial_sum"),
        ("hit_ratios_by_day_by_client_ipaddr_raw", 1, "partial_sum"),
        ("hit_ratios_by_day_by_client_username", 1, "partial_sum"),
        ("hit_ratios_by_day_by_client_username_raw", 1, "partial_sum"),
        ("client_own_hit_ratios", 1, "partial_sum"),
        ("uplink_bandwidth_saved", 1, "GreaterThan(reply_size,0)"),
    ],
)
def test_query_plans_minimise_scans_and_reduce_before_shuffle(
    spark, data_root, capsys, name, scans, expected_part
):
    run_report(name, access_log(spark, str(data_root / "sf0.001"))).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == scans
    assert expected_part in plan
    assert "Python" not in plan


def test_client_ratios_push_date_filter_down_to_scan(spark, data_root, capsys):
    ratios_df = standard.hit_ratios_by_day(
        access_log(spark, str(data_root / "sf0.001")), USER_COLUMN
    )
    ratios_df.filter("date_day = '2024-03-06'").explain("formatted")
    assert "EqualTo(date_day,2024-03-06)" in capsys.readouterr().out
