"""Proxy load and latency reports for dashboards and capacity planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cachetally.functions import clock
from cachetally.functions.measures import (
    descending,
    zero_if_null,
    percent,
    count_requests,
    sum_traffic,
)
from cachetally.functions.status import (
    UNKNOWN,
    is_denied,
    is_hit,
    is_miss,
    is_saved,
    is_server_error,
    outcome,
)
from cachetally.functions.text import media_type
from cachetally.operators.joins import null_safe_join
from cachetally.operators.rollup import summarise, with_weights
from cachetally.operators.running import with_running_aggregates
from cachetally.schema import ADDRESS_COLUMN
from cachetally.scratch import materialise

_DAY_MS = clock.DAY * 1000
_MINUTE_MS = clock.MINUTE * 1000

# The `hier_status` value for unfetched replies, and its prefix for fetches after a timeout.
_NOT_FETCHED = "NONE"
_TIMEOUT_PREFIX = "TIMEOUT_"


def daily_cache_overview(rows: DataFrame) -> DataFrame:
    """Return one dashboard row per day: outcomes, traffic, distinct clients and the top domain.

    Grouping sets aggregate each day by address, user and domain in a single scan. Counting the
    groups gives the distinct counts, and summing the domain groups gives the daily totals.
    """
    measures = {
        "total_requests": count_requests(),
        "hit_requests": count_requests(is_hit()),
        "miss_requests": count_requests(is_miss()),
        "denied_requests": count_requests(is_denied()),
        "other_requests": count_requests(outcome() == "other"),
        "total_traffic": sum_traffic(),
        "saved_traffic_bytes": sum_traffic(is_saved()),
    }
    dimensions = {
        "addresses": ADDRESS_COLUMN,
        "usernames": "username",
        "domains": "request_url",
    }
    is_domain_group = F.grouping("request_url") == 0
    grouped = (
        with_weights(rows)
        .groupingSets(
            [("date_day", column) for column in dimensions.values()],
            "date_day",
            *dimensions.values(),
        )
        .agg(
            *[
                F.when(is_domain_group, measure).alias(name)
                for name, measure in measures.items()
            ]
        )
    )
    domain_sort_key = F.struct(descending("total_requests"), "request_url")
    top_domain = F.min(F.when(F.col("request_url").isNotNull(), domain_sort_key))
    return grouped.groupBy("date_day").agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in measures],
        *[F.count(column).alias(name) for name, column in dimensions.items()],
        top_domain["request_url"].alias("top_domain"),
    )


def traffic_breakdown(log: DataFrame) -> DataFrame:
    """Aggregate requests and traffic by outcome, method and media type, with all subtotals.

    `total_level` is a bitmask of the rolled-up dimensions: 4 for outcome, 2 for method and 1 for
    media type. The log is pre-aggregated because the cube expands each input row eightfold.
    """
    return (
        summarise(log, ["request_status", "request_method", "mime_type"])
        .withColumns({"outcome": outcome(), "media_type": media_type("mime_type")})
        .cube("outcome", "request_method", "media_type")
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            count_requests().alias("total_requests"),
            zero_if_null(sum_traffic()).alias("total_traffic"),
        )
        .selectExpr("total_level", "* EXCEPT (total_level)")
    )


def fetch_routes_by_day(log: DataFrame) -> DataFrame:
    """Aggregate fetched replies by day and route, such as direct, parent or sibling cache.

    Fetches that followed a peer timeout are grouped under their base route and also counted in
    `peer_timeouts`. Requests with an unknown route are grouped under null.
    """
    route = F.regexp_replace("hier_status", f"^{_TIMEOUT_PREFIX}", "")
    return (
        log.filter(~F.col("hier_status").eqNullSafe(_NOT_FETCHED))
        .groupBy("date_day", route.alias("route"))
        .agg(
            F.count("*").alias("total_requests"),
            zero_if_null(F.sum("reply_size")).alias("total_traffic"),
            F.avg("response_time").alias("mean_ms"),
            F.count_if(is_server_error()).alias("server_errors"),
            F.count_if(F.col("hier_status").startswith(_TIMEOUT_PREFIX)).alias(
                "peer_timeouts"
            ),
        )
    )


def hourly_load_profile(log: DataFrame) -> DataFrame:
    """Return the load and hit ratio for each UTC hour of the week. Monday is day 1."""
    hour = F.col("hour")
    return (
        log.filter("time_since_epoch IS NOT NULL")
        .groupBy(clock.period(clock.HOUR).alias("hour"))
        .agg(
            F.count("*").alias("n"),
            F.sum("reply_size").alias("bytes"),
            F.count_if(is_hit()).alias("hits"),
        )
        .groupBy(
            (F.weekday(clock.date_from_epoch_hours(hour)) + 1).alias("day_of_week"),
            clock.hour_of_day(hour).alias("hour_of_day"),
        )
        .agg(
            count_requests().alias("total_requests"),
            zero_if_null(sum_traffic()).alias("total_traffic"),
            percent(F.sum("hits"), count_requests()).alias("request_hit_ratio"),
            F.count("*").alias("active_days"),
            F.max("n").alias("busiest_requests"),
        )
    )


def peak_load_by_day(log: DataFrame) -> DataFrame:
    """Return the busiest second and the peak number of in-flight requests for each UTC day."""
    timestamped = log.filter("time_since_epoch IS NOT NULL")
    peak = F.min(F.struct(descending("count"), "second", "count"))
    peak_rates = (
        timestamped.groupBy(clock.period(1).alias("second"))
        .count()
        .groupBy(F.floor(F.col("second") / clock.DAY).alias("day"))
        .agg(
            peak["count"].alias("peak_per_second"), peak["second"].alias("peak_second")
        )
    )
    return peak_rates.join(_peak_in_flight(timestamped), "day", "left").select(
        clock.date_from_epoch_days(F.col("day")).alias("date_day"),
        "peak_per_second",
        "peak_second",
        zero_if_null("peak_in_flight").alias("peak_in_flight"),
    )


def _peak_in_flight(requests: DataFrame) -> DataFrame:
    """Compute daily peak concurrency with a sweep line over request start and end events.

    The running sum is computed within each minute, then across each day's minutes. Requests are
    split at midnight and count on every day they overlap, so days are independent. Deltas are
    pre-aggregated per millisecond, so no window partition exceeds 60,000 rows.
    """
    deltas = (
        requests.filter("response_time > 0")
        .withColumn("end", clock.epoch_millis())
        .selectExpr("end - response_time AS start", "end")
        .selectExpr(
            "*",
            f"explode(sequence(floor(start / {_DAY_MS}), floor((end - 1) / {_DAY_MS}))) AS day",
        )
        .selectExpr(
            "day",
            f"stack(2, greatest(start, day * {_DAY_MS}), 1, end, -1) AS (ms, change)",
        )
        .filter(f"ms < (day + 1) * {_DAY_MS}")
        .groupBy("day", "ms")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", F.floor(F.col("ms") / _MINUTE_MS))
    )
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minute_window = running_window.partitionBy("minute").orderBy("ms")
    day_window = running_window.partitionBy("day").orderBy("minute")
    return (
        deltas.withColumn("rise", F.sum("change").over(minute_window))
        .groupBy("day", "minute")
        .agg(F.sum("change").alias("change"), F.max("rise").alias("rise"))
        .withColumn("at_minute_end", F.sum("change").over(day_window))
        .groupBy("day")
        .agg(F.expr("max(at_minute_end - change + rise) AS peak_in_flight"))
    )


def response_time_percentiles(
    log: DataFrame, levels: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank response time percentiles per day and outcome.

    Percentiles come from a cumulative millisecond histogram, so no task holds all of a day's values.
    """
    group_keys = ["date_day", "outcome"]
    histogram = materialise(
        log.filter("response_time IS NOT NULL")
        .groupBy("date_day", outcome().alias("outcome"), "response_time")
        .agg(F.count("*").alias("n"))
    )
    cumulative = with_running_aggregates(
        histogram,
        {"up_to_here": (F.sum, F.col("n"))},
        groups=group_keys,
        order=["response_time"],
        slice_by=F.shiftright("response_time", 16),
    )
    totals = histogram.groupBy(group_keys).agg(
        count_requests().alias("timed_requests"),
        F.expr("sum(n * CAST(response_time AS double)) / sum(n) AS mean_ms"),
    )
    percentiles = [
        F.expr(
            f"min(response_time) FILTER (WHERE 100 * up_to_here >= {level} * timed_requests)"
        )
        for level in levels
    ]
    # The totals are safe to broadcast: at most four rows per day, regardless of log size.
    return (
        null_safe_join(cumulative, F.broadcast(totals), group_keys)
        .groupBy(*group_keys, "timed_requests", "mean_ms")
        .agg(
            *[value.alias(f"p{level}_ms") for level, value in zip(levels, percentiles)],
            F.max("response_time").alias("max_ms"),
        )
    )


def failing_upstream_servers(log: DataFrame) -> DataFrame:
    """Return the daily failure rate and longest failure streak of upstream servers with 5xx replies.

    Streaks are found with the gaps-and-islands technique: two failures are in the same streak if
    and only if the same number of successes precedes them.
    """
    group_keys = ["date_day", "server_ip_addr"]
    replies = log.filter(
        F.expr("date_day IS NOT NULL AND time_since_epoch IS NOT NULL")
        & (F.col("server_ip_addr") != UNKNOWN)
    ).select(*group_keys, "time_since_epoch", "id", is_server_error().alias("failed"))
    with_success_counts = with_running_aggregates(
        replies,
        {"successes": (F.sum, F.expr("IF(failed, 0, 1)"))},
        groups=group_keys,
        order=["time_since_epoch", "id"],
        row_count=log.count(),
    )
    return (
        with_success_counts.groupBy(
            *group_keys, F.when(F.col("failed"), F.col("successes"))
        )
        .agg(F.count("*").alias("n"), F.count_if("failed").alias("run"))
        .groupBy(group_keys)
        .agg(
            count_requests().alias("total_requests"),
            F.sum("run").alias("failures"),
            percent(F.sum("run"), count_requests()).alias("failure_percent"),
            F.max("run").alias("longest_run"),
        )
        .filter("failures > 0")
    )
