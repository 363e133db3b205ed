"""Test models against brute-force reference implementations or for accuracy on held-out days."""

from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
from pyspark.sql import functions as F

from cachetally.models.behaviour import cluster_clients, unusual_client_days
from cachetally.models.blocklist import blocklist_candidates
from cachetally.models.forecast import forecast_hourly_requests
from cachetally.models.hit_prediction import predict_cache_hits
from cachetally.sources.datasets import access_log
from tests.building import SECONDS_PER_DAY, START_EPOCH, create_log_df, march, request
from tests.comparing import assert_same_rows, fetch_sql_rows

_FIRST_DAY = march(25)
_START_TIMESTAMP = START_EPOCH + 24 * SECONDS_PER_DAY


def test_blocklist_scores_match_python_reference(spark, awkward_folder):
    log_df = access_log(spark, awkward_folder)
    domains_by_ip = defaultdict(set)
    ips_by_domain = defaultdict(set)
    denial_flags = defaultdict(list)
    for row in log_df.dropna(subset=["client_src_ip_addr", "request_url"]).collect():
        domains_by_ip[row.client_src_ip_addr].add(row.request_url)
        ips_by_domain[row.request_url].add(row.client_src_ip_addr)
        is_forbidden = (row.request_status, row.http_status_code) == (
            "TCP_DENIED",
            "403",
        )
        denial_flags[row.request_url].append(is_forbidden)
    allowed = [domain for domain, flags in denial_flags.items() if fmean(flags) <= 0.5]
    scores = dict.fromkeys(denial_flags, 1.0) | dict.fromkeys(allowed, 0.0)
    for _ in range(10):
        risk = {
            ip: fmean(map(scores.get, domains)) for ip, domains in domains_by_ip.items()
        }
        scores |= {
            domain: 0.85 * fmean(map(risk.get, ips_by_domain[domain]))
            for domain in allowed
        }

    assert 0 < len(allowed) < len(scores)
    expected = [
        (domain, len(ips_by_domain[domain]), scores[domain]) for domain in allowed
    ]
    assert_same_rows(blocklist_candidates(log_df), expected)


def test_hit_prediction_beats_mean_hit_rate_baseline(spark, awkward_folder):
    log_df = access_log(spark, awkward_folder)
    is_holdout = F.col("date_day") >= _FIRST_DAY
    hit_rate = (
        log_df.filter(~is_holdout)
        .selectExpr("avg(int(request_status LIKE '%HIT'))")
        .first()[0]
    )
    predictions = predict_cache_hits(log_df, _FIRST_DAY).collect()
    labels_df = log_df.filter(is_holdout).selectExpr(
        "id", "endswith(request_status, 'HIT')"
    )

    assert_same_rows([row[:2] for row in predictions], labels_df)
    assert all(0 <= row.hit_probability <= 1 for row in predictions)
    labelled = [row for row in predictions if row.is_hit is not None]
    brier_score = fmean((row.hit_probability - row.is_hit) ** 2 for row in labelled)
    assert brier_score <= 0.8 * fmean((hit_rate - row.is_hit) ** 2 for row in labelled)


def test_hit_prediction_has_no_label_leakage(spark):
    holdout_time = {"time": _START_TIMESTAMP}
    unseen_features = {"request_url": None, "request_method": "BREW", "mime_type": None}
    training = [
        request(1, request_status="TCP_HIT"),
        request(2, request_url="b.example"),
    ]

    def predict_with_status(status: str):
        holdout = [
            request(3, **holdout_time),
            request(4, **holdout_time, **unseen_features),
            request(5, None),
        ]
        log_df = create_log_df(
            spark, *training, *[row | {"request_status": status} for row in holdout]
        )
        return dict(predict_cache_hits(log_df, _FIRST_DAY).drop("is_hit").collect())

    probabilities = predict_with_status("TCP_HIT")
    assert probabilities == predict_with_status("TCP_MISS")
    assert probabilities.keys() == {3, 4} and probabilities[3] > probabilities[4]


def test_forecast_beats_seasonal_naive_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    hour_expr = f"floor((time_since_epoch - {_START_TIMESTAMP}) / 3600)::BIGINT"
    counts = Counter(
        dict(
            fetch_sql_rows(
                f"SELECT {hour_expr}, count(*) FROM access_log GROUP BY 1", data_dir
            )
        )
    )
    forecast = sorted(
        forecast_hourly_requests(access_log(spark, data_dir), _FIRST_DAY).collect()
    )

    assert [row.actual_requests for row in forecast] == [
        counts[hour] for hour in range(168)
    ]
    mae = fmean(abs(row.forecast_requests - row.actual_requests) for row in forecast)
    assert mae <= fmean(abs(counts[hour - 168] - counts[hour]) for hour in range(168))


def test_forecast_captures_trend_and_seasonality_and_ignores_outliers(spark):
    # Synthetic load with 10% weekly growth and a backup in the early hours of every Wednesday.
    hours_df = spark.range(-504, 168).selectExpr(
        "id AS hour",
        "IF(pmod(id, 24) BETWEEN 8 AND 17 AND pmod(id, 168) < 120, 200, 20)"
        " + IF(pmod(id, 168) BETWEEN 48 AND 51, 400, 0) AS usual",
        "CASE WHEN id BETWEEN -140 AND -130 THEN 0 WHEN id BETWEEN -300 AND -295 THEN 9"
        " ELSE pow(1.1, id / 168) END AS factor",
    )
    log_df = hours_df.selectExpr(
        f"CAST({_START_TIMESTAMP} + hour * 3600 AS decimal(15,3)) AS time_since_epoch",
        "explode(array_repeat(0, int(usual * factor)))",
    )
    forecast_df = forecast_hourly_requests(log_df, _FIRST_DAY)
    wape_expr = "sum(abs(forecast_requests - actual_requests)) / sum(actual_requests)"
    assert forecast_df.selectExpr(wape_expr).first()[0] < 0.08


def test_forecast_uses_only_training_window(spark, awkward_folder):
    log_df = access_log(spark, awkward_folder)
    time = F.col("time_since_epoch")
    training_df = log_df.filter(
        (time >= _START_TIMESTAMP - 21 * SECONDS_PER_DAY) & (time < _START_TIMESTAMP)
    )
    assert_same_rows(
        forecast_hourly_requests(log_df, _FIRST_DAY).drop("actual_requests"),
        forecast_hourly_requests(training_df, _FIRST_DAY).drop("actual_requests"),
    )
    zero_forecast_df = forecast_hourly_requests(log_df.filter("false"), _FIRST_DAY)
    assert_same_rows(
        zero_forecast_df.select("actual_requests", "forecast_requests"),
        [(0, 0.0)] * 168,
    )


def test_clusters_are_compact_and_clients_map_to_nearest_centroid(
    spark, awkward_folder
):
    clients = cluster_clients(access_log(spark, awkward_folder)).collect()
    features_sql = """
        SELECT client_src_ip_addr, count(*), avg(if(ends_with(request_status, 'HIT'), 1, 0)),
            avg(if(request_status = 'TCP_DENIED', 1, 0)), avg(if(username = '-', 1, 0)),
            avg(if(hour(make_timestamp(floor(time_since_epoch)::BIGINT * 1000000))
                BETWEEN 6 AND 19, 0, 1))
        FROM access_log WHERE client_src_ip_addr IS NOT NULL AND time_since_epoch IS NOT NULL
        GROUP BY 1
    """
    assert_same_rows(
        [row[:-1] for row in clients], fetch_sql_rows(features_sql, awkward_folder)
    )

    points = np.array([row[2:-1] for row in clients])
    labels = np.array([row.cluster_id for row in clients])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (
        (points - points.mean(0)) ** 2
    ).sum()


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    log_df = create_log_df(spark, request(1), request(2, client_src_ip_addr="10.0.0.2"))
    assert len({row.cluster_id for row in cluster_clients(log_df).collect()}) == 1
    assert cluster_clients(log_df.filter("false")).isEmpty()


def test_anomaly_detection_uses_per_client_baseline(spark):
    def build_requests(address: str, day: int, count: int, **overrides) -> list[dict]:
        return [
            request(
                0,
                START_EPOCH + day * SECONDS_PER_DAY,
                client_src_ip_addr=address,
                **overrides,
            )
        ] * count

    rows = build_requests("newcomer", 9, 5) + build_requests("newcomer", 10, 400)
    for day in range(11):
        rows += build_requests("always busy", day, 400 + day)
        for address in ("steady", "flooding", "leaking", "probing"):
            rows += build_requests(address, day, 30 + day % 3)
    rows += build_requests("flooding", 10, 400)
    rows += build_requests("leaking", 10, 1, reply_size=10**10)
    rows += build_requests("probing", 10, 60, request_status="TCP_DENIED")

    flagged_df = unusual_client_days(create_log_df(spark, *rows))
    assert_same_rows(
        flagged_df.select(
            "date_day", "client_src_ip_addr", "measure", "flagged_percent"
        ),
        [
            (march(11), "flooding", "total_requests", 60),
            (march(11), "leaking", "total_traffic", 60),
            (march(11), "probing", "denied_requests", 60),
        ],
    )


def test_anomaly_detection_flags_drop_to_low_or_zero_activity(spark):
    daily_counts_by_client = {
        "steady": [400] * 10,
        "quiet": [400] * 9 + [2],
        "silent": [400] * 8,
        "on and off": [400] * 5 + [0] + [400] * 3,
    }
    rows = [
        request(0, START_EPOCH + day * SECONDS_PER_DAY, client_src_ip_addr=address)
        for address, daily_counts in daily_counts_by_client.items()
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    flagged_df = unusual_client_days(create_log_df(spark, *rows))
    assert_same_rows(
        flagged_df.selectExpr(
            "date_day", "client_src_ip_addr", "total_requests", "score < 0"
        ),
        [(march(10), "quiet", 2, True), (march(9), "silent", 0, True)],
    )
