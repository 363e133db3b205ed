"""Test that approximate aggregations stay within their error bounds."""

import pytest
from pyspark.sql import functions as F

from cachetally.jobs.sketches import store_reach_sketches
from cachetally.reports import estimates
from cachetally.schema import ADDRESS_COLUMN
from cachetally.scratch import materialise
from cachetally.sources.datasets import access_log
from tests.building import create_log_df, march, request
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark, awkward_folder):
    """Return the edge-case log plus synthetic days whose clients and domains exceed sketch size."""
    high_cardinality_df = spark.range(0, 150_000, 1, 4).selectExpr(
        "date_add(DATE '2024-05-06', int(id % 2)) AS date_day",
        f"concat('client', id % 100003) AS {ADDRESS_COLUMN}",
        "CASE WHEN id % 3 = 0 THEN 'hot.example' WHEN id % 101 = 1 THEN 'just-in.example' "
        "WHEN id % 151 = 1 THEN 'just-out.example' ELSE concat(id, '.example') END AS request_url",
        "hash(id) AS response_time",
        "id AS reply_size",
    )
    log_df = access_log(spark, awkward_folder)
    return materialise(
        log_df.unionByName(high_cardinality_df, allowMissingColumns=True)
    )


def _is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 0.03 * exact


def test_distinct_counts_per_day(rows):
    distinct_aggs = map(F.count_distinct, [ADDRESS_COLUMN, "username", "request_url"])
    exact = {
        r[0]: r
        for r in rows.groupBy("date_day").agg(F.count("*"), *distinct_aggs).collect()
    }
    actual = estimates.approx_clients_by_day(rows).collect()
    assert {row[:2] for row in actual} == {row[:2] for row in exact.values()}
    assert all(all(map(_is_close, row[2:], exact[row.date_day][2:])) for row in actual)


def test_distinct_counts_ignore_duplicates_and_row_order(rows):
    assert_same_rows(
        estimates.approx_clients_by_day(rows.union(rows).repartition(3)).drop(
            "total_requests"
        ),
        estimates.approx_clients_by_day(rows).drop("total_requests"),
    )


def test_weekly_reach_from_sketches_stored_in_overlapping_runs(warehouse, rows):
    sketches = warehouse.table("sketches")
    store_reach_sketches(rows.filter("hash(reply_size) < 100000000"), sketches)
    store_reach_sketches(rows.filter("hash(reply_size) > -100000000"), sketches)
    exact_df = (
        rows.dropna(subset=["date_day", "request_url", ADDRESS_COLUMN])
        .groupBy(F.date_sub("date_day", F.weekday("date_day")), "request_url")
        .agg(F.count_distinct("date_day"), F.count_distinct(ADDRESS_COLUMN))
    )
    exact = {row[:3]: row[3] for row in exact_df.collect()}
    actual = {
        row[:3]: row[3]
        for row in estimates.weekly_domain_reach(sketches.read()).collect()
    }
    assert actual.keys() == exact.keys()
    assert all(_is_close(actual[key], exact[key]) for key in exact)


def test_heavy_hitters_include_all_frequent_domains_and_no_rare_ones(rows):
    counts = dict(
        rows.dropna(subset="request_url").groupBy("request_url").count().collect()
    )
    total = sum(counts.values())
    actual = estimates.approx_heavy_domains(rows).collect()
    heavy_hitters = {row.request_url for row in actual}
    assert heavy_hitters >= {
        domain for domain, count in counts.items() if count >= 0.005 * total
    }
    assert "just-in.example" in heavy_hitters
    for domain, estimate, total_requests in actual:
        assert counts[domain] >= 0.004 * total
        assert abs(estimate - counts[domain]) <= 0.001 * total
        assert total_requests == total


def test_estimates_count_empty_strings_and_ignore_nulls(spark):
    log_df = create_log_df(
        spark, request(1, request_url="", username=""), request(2, request_url=None)
    )
    assert_same_rows(estimates.approx_heavy_domains(log_df), [("", 1, 1)])
    assert_same_rows(estimates.approx_clients_by_day(log_df), [(march(1), 2, 1, 2, 1)])


def test_percentiles_are_observed_values_within_one_percent_rank_error(rows):
    metric_cols = ["response_time", "reply_size"]
    non_null_df = rows.dropna(subset=["request_url", *metric_cols])
    values_df = non_null_df.groupBy("request_url").agg(
        *map(F.collect_list, metric_cols)
    )
    exact = {domain: values for domain, *values in values_df.collect()}
    actual = estimates.approx_domain_percentiles(rows).collect()
    assert {row[:2] for row in actual} == {
        (name, len(times)) for name, (times, _) in exact.items()
    }
    for domain, count, *percentiles in actual:
        times, sizes = exact[domain]
        quantile_specs = [(times, 0.5), (times, 0.95), (sizes, 0.5), (sizes, 0.95)]
        for estimate, (values, quantile) in zip(
            percentiles, quantile_specs, strict=True
        ):
            assert estimate in values
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.01) * count
            )
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.01) * count
            )
