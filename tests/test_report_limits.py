"""Test report boundary conditions against hand-computed results."""

from datetime import date

from cachetally.operators.rollup import summarise
from cachetally.reports import bandwidth, clients, domains, load, quality, users
from tests.building import SECONDS_PER_DAY, START_EPOCH, create_log_df, march, request
from tests.comparing import assert_same_rows

_AUTH_CHALLENGE_FIELDS = {
    "request_status": "TCP_DENIED",
    "http_status_code": "407",
    "username": "-",
}


def test_gap_of_exactly_30_minutes_continues_session(spark):
    visits = [(-900, "a"), (900, "b"), (2700, "a"), (4500.001, "a"), (4500.001, None)]
    rows = [
        request(id, START_EPOCH + offset, request_url=url)
        for id, (offset, url) in enumerate(visits)
    ]
    sessions_df = clients.client_sessions(create_log_df(spark, *rows))
    assert_same_rows(sessions_df.select("total_requests", "domains"), [(3, 2), (2, 1)])


def test_auth_challenge_is_answered_within_five_seconds_across_midnight(spark):
    log_df = create_log_df(
        spark,
        request(1, START_EPOCH - 3.001, **_AUTH_CHALLENGE_FIELDS),
        request(2, START_EPOCH - 3, **_AUTH_CHALLENGE_FIELDS),
        request(3, START_EPOCH + 2),
        request(4, START_EPOCH + 2, **_AUTH_CHALLENGE_FIELDS),
        request(5, START_EPOCH + 2.001, **_AUTH_CHALLENGE_FIELDS),
        request(6, START_EPOCH + 2, **_AUTH_CHALLENGE_FIELDS, request_url="b.example"),
    )
    outcomes_df = clients.auth_challenge_outcomes(log_df).select(
        "challenges", "unanswered"
    )
    assert_same_rows(outcomes_df, [(2, 1), (3, 2)])


def test_attributes_anonymous_request_to_latest_user_within_15_minutes(spark):
    log_df = create_log_df(
        spark,
        request(1, START_EPOCH - 0.001, username="-"),
        request(2, START_EPOCH, username="-"),
        request(3, START_EPOCH, username="bo"),
        request(4, START_EPOCH, username="ann"),
        request(5, START_EPOCH + 900, username="-"),
        request(6, START_EPOCH + 900.001, username="-"),
        request(7, None, username="-"),
    )
    assert_same_rows(
        users.attribute_anonymous_requests(log_df).select(
            "id", "attributed_username", "source_id"
        ),
        [
            (1, None, None),
            (2, "ann", 4),
            (5, "ann", 4),
            (6, None, None),
            (7, None, None),
        ],
    )


def test_gateway_addresses_do_not_link_identities(spark):
    users_by_address = {
        "desk": "ab",
        "laptop": "bc",
        "phone": "c",
        "gateway": "cde",
        "kiosk": "d-",
    }
    pairs = [
        (address, user)
        for address, usernames in users_by_address.items()
        for user in usernames
    ]
    rows = [
        request(id, client_src_ip_addr=a, username=u) for id, (a, u) in enumerate(pairs)
    ]
    assert_same_rows(
        users.linked_client_identities(create_log_df(spark, *rows), gateway_above=2),
        [
            ("a", "a", 3, 3),
            ("b", "a", 3, 3),
            ("c", "a", 3, 3),
            ("d", "d", 1, 1),
            ("e", "e", 1, 0),
        ],
    )


def test_in_flight_interval_spans_days_and_excludes_end_time(spark):
    log_df = create_log_df(
        spark,
        request(1, START_EPOCH + 10, response_time=5000),
        request(2, START_EPOCH + 15, response_time=5000),
        request(3, START_EPOCH + SECONDS_PER_DAY + 10, response_time=0),
        request(
            4,
            START_EPOCH + 2 * SECONDS_PER_DAY,
            response_time=(SECONDS_PER_DAY + 60) * 1000,
        ),
    )
    peaks_df = load.peak_load_by_day(log_df).select("date_day", "peak_in_flight")
    assert_same_rows(peaks_df, [(march(1), 1), (march(2), 1), (march(3), 0)])


def test_logging_gap_must_exceed_ten_minutes(spark):
    log_df = create_log_df(
        spark,
        request(1),
        request(2, START_EPOCH + 600),
        request(3, START_EPOCH + 1200.001),
    )
    assert_same_rows(quality.logging_gaps(log_df).select("gap_ms"), [(600_001,)])


def test_reports_only_first_request_exceeding_quota(spark):
    sizes = [60, 40, None, 1, -50, 70, -70]
    rows = [
        request(-offset, START_EPOCH + offset, reply_size=size)
        for offset, size in enumerate(sizes)
    ]
    crossings_df = users.quota_crossings(
        create_log_df(spark, *rows, request(1, username="bo")), 100
    )
    assert_same_rows(crossings_df, [(march(1), "ann", START_EPOCH + 3, -3, 101, 51)])


def test_detects_polling_despite_jitter_bursts_and_gap(spark):
    poll_offsets = [
        60 * n + (0.4, 0, -0.4)[n % 3] + SECONDS_PER_DAY * (n > 15) for n in range(26)
    ]
    client_offsets = {
        "updater": poll_offsets + [t + 0.1 for t in poll_offsets],
        "reader": [n**3 for n in range(40)],
    }
    visits = [
        (address, START_EPOCH + t)
        for address, offsets in client_offsets.items()
        for t in offsets
    ]
    rows = [
        request(id, ts, client_src_ip_addr=address)
        for id, (address, ts) in enumerate(visits)
    ]
    polling_df = clients.polling_clients(create_log_df(spark, *rows))
    assert_same_rows(polling_df, [("updater", "a.example", 60, 24, 96.0)])


def test_timeouts_count_under_base_route_and_null_route_is_kept(spark):
    log_df = create_log_df(
        spark,
        request(1, response_time=10),
        request(
            2, hier_status="TIMEOUT_DIRECT", response_time=30, http_status_code="503"
        ),
        request(3, hier_status="NONE"),
        request(4, hier_status=None, reply_size=None),
    )
    routes_df = load.fetch_routes_by_day(log_df).drop("date_day")
    assert_same_rows(
        routes_df, [("DIRECT", 2, 200, 20.0, 1, 1), (None, 1, 0, 42.0, 0, 0)]
    )


def test_success_resets_failure_streak_and_id_breaks_timestamp_ties(spark):
    codes = ["500", "502", "200", "503", "503", "504", "404", "500"]
    rows = [
        request(id, START_EPOCH + id // 4, http_status_code=code)
        for id, code in enumerate(codes)
    ]
    failing_servers_df = load.failing_upstream_servers(
        create_log_df(spark, *rows[::-1], request(9, server_ip_addr="b"))
    )
    assert_same_rows(failing_servers_df, [(march(1), "192.0.2.1", 8, 6, 75.0, 3)])


def test_percentiles_use_nearest_rank_method(spark):
    rows = [request(ms, response_time=ms) for ms in [*range(1, 20), 100_000]]
    percentiles_df = load.response_time_percentiles(
        create_log_df(spark, *rows, request(0, response_time=None))
    )
    assert_same_rows(
        percentiles_df, [(march(1), "miss", 20, 5009.5, 10, 19, 100_000, 100_000)]
    )


def test_tied_users_share_traffic_rank_and_next_rank_is_skipped(spark):
    sizes = {"ann": 400, "bo": 400, "cy": 200, "di": None}
    rows = [request(1, username=name, reply_size=size) for name, size in sizes.items()]
    usage_df = users.monthly_usage_by_user(create_log_df(spark, *rows))
    assert_same_rows(
        usage_df.select("username", "traffic_percent", "traffic_rank"),
        [("ann", 40.0, 1), ("bo", 40.0, 1), ("cy", 20.0, 3), ("di", 0.0, 4)],
    )


def test_top_domain_previous_rank_uses_preceding_calendar_month(spark):
    sizes = [
        (1, "a", 9),
        (1, "b", 9),
        (1, "c", 1),
        (2, "c", 5),
        (2, "a", 4),
        (4, "c", 1),
    ]
    rows = [
        request(1, date_day=date(2024, m, 9), request_url=url, reply_size=n)
        for m, url, n in sizes
    ]
    top_domains_df = domains.monthly_top_domains(create_log_df(spark, *rows), limit=1)
    assert_same_rows(
        top_domains_df.selectExpr("month(month_start)", "request_url", "previous_rank"),
        [(1, "a", None), (2, "c", 3), (4, "c", None)],
    )


def test_active_clients_rolling_window_is_exactly_seven_days(spark):
    visits = [(1, "a"), (1, "a"), (2, "b"), (7, "b"), (8, "c"), (8, "b")]
    rows = [
        request(1, date_day=march(day), client_src_ip_addr=address)
        for day, address in visits
    ]
    assert_same_rows(
        clients.active_clients_rolling_week(create_log_df(spark, *rows)),
        [
            (march(1), 1, 1, 1),
            (march(2), 1, 2, 1),
            (march(7), 1, 2, 0),
            (march(8), 2, 2, 1),
        ],
    )


def test_daily_p95_billing_excludes_exactly_top_14_slots(spark):
    # Each reply transfers at 8 bit/s: the miss spans 14 slots and the hit spans 14.5.
    log_df = create_log_df(
        spark,
        request(1, START_EPOCH + 4200, response_time=4_200_000, reply_size=4200),
        request(
            2,
            START_EPOCH + 4350,
            response_time=4_350_000,
            reply_size=4350,
            request_status="TCP_HIT",
        ),
    )
    assert_same_rows(
        bandwidth.uplink_bandwidth_saved(log_df),
        [
            ("day", march(1), 4.0, 0.0, 16.0, 8.0),
            ("month", march(1), 0.0, 0.0, 16.0, 8.0),
        ],
    )


def test_caching_and_mix_effects_sum_to_hit_ratio_change(spark):
    # Uppercase letters mark cache hits, so the hit ratio rises from 25% to 75%.
    rows = [
        request(
            1,
            date_day=march(day),
            request_url=url.lower(),
            request_status="HIT" * url.isupper(),
        )
        for day, urls in {1: "Aabb", 8: "AAAc", 9: "a"}.items()
        for url in urls
    ]
    assert_same_rows(
        domains.explain_hit_ratio_changes(create_log_df(spark, *rows)).drop("date_day"),
        [("a", 3, 2, 37.5, 6.25), ("b", 0, 2, 0.0, 12.5), ("c", 1, 0, 0.0, -6.25)],
    )


def test_reconciliation_detects_key_mismatches_when_daily_totals_match(spark):
    matching_rows = [request(1), request(2, START_EPOCH + SECONDS_PER_DAY)]
    log_df = create_log_df(
        spark,
        *matching_rows,
        request(3, username="bo"),
        request(4, username=None, reply_size=0),
    )
    summary_source_df = create_log_df(
        spark,
        *matching_rows,
        request(3, username="Bo"),
        request(4, username=None, reply_size=None),
    )
    mismatches_df = quality.reconcile_summary_with_detail(
        log_df, summarise(summary_source_df)
    )
    assert_same_rows(mismatches_df, [(march(1), 3, 3, 200, 200, 1, 1, 1)])
