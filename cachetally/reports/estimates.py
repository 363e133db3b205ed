"""Approximate reports using sketches whose size is bounded regardless of request or client count."""

from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachetally.functions.measures import count_requests
from cachetally.operators.rollup import with_weights
from cachetally.schema import ADDRESS_COLUMN

# A theta sketch keeps the 2^14 smallest hashes. It is exact up to that cardinality, and above it
# has a standard error of 0.8% using 128 kB. Unlike Spark's HyperLogLog, it is order-independent.
_LOG2_NOMINAL_ENTRIES = 14

# A frequent-items sketch of this size has a count error of at most 0.022% of all rows.
_MAX_TRACKED_DOMAINS = 10_000

# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 64

# Percentile rank error is at most 1/1000 of a domain's row count.
_PERCENTILE_ACCURACY = 1000


def approx_clients_by_day(rows: DataFrame) -> DataFrame:
    """Return exact request counts and approximate distinct addresses, users and domains per day."""
    columns_by_alias = {
        "addresses": ADDRESS_COLUMN,
        "usernames": "username",
        "domains": "request_url",
    }
    return (
        with_weights(rows)
        .groupBy("date_day")
        .agg(
            count_requests().alias("total_requests"),
            *[
                F.theta_sketch_estimate(_distinct_sketch(column)).alias(name)
                for name, column in columns_by_alias.items()
            ],
        )
    )


def daily_reach_sketches(rows: DataFrame) -> DataFrame:
    """Build a mergeable sketch of client addresses for each day and domain."""
    return (
        rows.filter(
            f"date_day IS NOT NULL AND request_url IS NOT NULL AND {ADDRESS_COLUMN} IS NOT NULL"
        )
        .groupBy("date_day", "request_url")
        .agg(_distinct_sketch(ADDRESS_COLUMN).alias("client_sketch"))
    )


def weekly_domain_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into active days and estimated distinct clients per week and domain."""
    merged_sketch = F.theta_union_agg("client_sketch", _LOG2_NOMINAL_ENTRIES)
    return sketches.groupBy(
        F.trunc("date_day", "week").alias("week_start"), "request_url"
    ).agg(
        F.expr(
            "bigint(bit_count(bit_or(shiftleft(1, weekday(date_day))))) AS active_days"
        ),
        F.theta_sketch_estimate(merged_sketch).alias("clients"),
    )


def approx_heavy_domains(log: DataFrame, share: float = 0.005) -> DataFrame:
    """Find heavy-hitter domains with at least `share` of requests, without counting every domain.

    To avoid false negatives, every domain whose estimate reaches 90% of that threshold is returned.
    """
    if not 0.003 <= share <= 1:
        raise ValueError(
            "share must lie between 0.003 and 1; count smaller domains exactly"
        )
    min_share = 0.9 * share
    merged_sketch = f"approx_top_k_combine(sketch, {_MAX_TRACKED_DOMAINS})"
    return (
        log.filter("request_url IS NOT NULL")
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(
                f"approx_top_k_accumulate(request_url, {_MAX_TRACKED_DOMAINS}) AS sketch"
            ),
            F.count("*").alias("n"),
        )
        # Group by a constant so an empty log yields no groups; Spark fails to merge zero sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(
                f"approx_top_k_estimate({merged_sketch}, {floor(1 / min_share)}) AS leaders"
            ),
            count_requests().alias("total_requests"),
        )
        .selectExpr(
            "inline(leaders) AS (request_url, estimated_requests)", "total_requests"
        )
        .filter(F.col("estimated_requests") >= F.col("total_requests") * min_share)
    )


def approx_domain_percentiles(log: DataFrame) -> DataFrame:
    """Estimate the median and 95th percentile of response time and reply size per domain."""
    time_percentiles = F.percentile_approx(
        "response_time", [0.5, 0.95], _PERCENTILE_ACCURACY
    )
    size_percentiles = F.percentile_approx(
        "reply_size", [0.5, 0.95], _PERCENTILE_ACCURACY
    )
    return (
        log.filter("request_url IS NOT NULL AND response_time IS NOT NULL")
        .filter("reply_size IS NOT NULL")
        .groupBy("request_url")
        .agg(
            F.count("*").alias("num_requests"),
            time_percentiles[0].alias("p50_ms"),
            time_percentiles[1].alias("p95_ms"),
            size_percentiles[0].alias("p50_bytes"),
            size_percentiles[1].alias("p95_bytes"),
        )
    )


def _distinct_sketch(column: str) -> Column:
    # Hash values first, because the sketch would otherwise ignore empty strings.
    hashed_value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.theta_sketch_agg(hashed_value, _LOG2_NOMINAL_ENTRIES)
