"""The 27 standard reports: who used the proxy, how much, and what the cache saved.

Each takes log rows. All but `last_queries` also take summary rows, or the `full_history` of both.
Days are the stored ones, text compares exactly, and a null day, client or domain is a group like
any other. Sums ignore unknown sizes and are null if no size is known.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachetally.functions.measures import percent, count_requests, sum_traffic
from cachetally.functions.status import is_denied, is_hit, is_miss, is_saved
from cachetally.operators.rollup import aggregate_with_daily_totals, with_weights
from cachetally.schema import ADDRESS_COLUMN, USER_COLUMN

Report = Callable[[DataFrame], DataFrame]

# The coarsest summary grain from which each family of reports can be computed.
DAY_GRAIN = ("date_day", "request_status")
ADDRESS_GRAIN = (*DAY_GRAIN, ADDRESS_COLUMN)
USER_GRAIN = (*DAY_GRAIN, USER_COLUMN)
DOMAIN_GRAIN = ("date_day", "request_url")

DEFAULT_ROW_LIMIT = 100

# Daily thresholds that a domain must exceed to be listed. Tune these to the site's traffic.
BUSY_REQUESTS_THRESHOLD = 100
BUSY_BYTES_THRESHOLD = 5_000_000

_RATIO_COLUMNS = ["request_hit_ratio", "byte_hit_ratio"]


def last_queries(log: DataFrame, limit: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Return the most recently stored requests, regardless of event time.

    The cutoff is computed from the id column alone, so Parquet statistics let the scan skip the
    other columns for nearly all rows.
    """
    latest_ids = log.select("id").orderBy(F.desc("id")).limit(limit)
    cutoff_id = latest_ids.agg(F.min("id")).scalar()
    return log.filter(F.col("id") >= cutoff_id).orderBy(F.desc("id")).limit(limit)


def cache_clients_by_day(rows: DataFrame, client: str) -> DataFrame:
    """Return the distinct clients that used the proxy on each day."""
    return rows.select("date_day", client).distinct().orderBy("date_day", client)


def requests_by_day(rows: DataFrame) -> DataFrame:
    """Count requests per day."""
    return _aggregate_by_day(rows, count_requests().alias("total_requests"))


def total_traffic_by_day(rows: DataFrame, client: str | None = None) -> DataFrame:
    """Sum the bytes sent per day, or per day and client."""
    return _aggregate_by_day(rows, sum_traffic().alias("total_traffic"), client)


def hit_requests_by_day(rows: DataFrame, client: str | None = None) -> DataFrame:
    """Count cache hits per day, or per day and client. Groups without hits are omitted."""
    return _aggregate_by_day(
        rows.filter(is_hit()), count_requests().alias("hit_requests"), client
    )


def hit_traffic_by_day(rows: DataFrame, client: str | None = None) -> DataFrame:
    """Sum cache hit bytes per day, or per day and client. Groups without hits are omitted."""
    return _aggregate_by_day(
        rows.filter(is_hit()), sum_traffic().alias("hit_traffic"), client
    )


def miss_requests_by_day(rows: DataFrame) -> DataFrame:
    """Count cache misses per day. Days without misses are omitted."""
    return _aggregate_by_day(
        rows.filter(is_miss()), count_requests().alias("miss_requests")
    )


def denied_traffic_by_day(rows: DataFrame) -> DataFrame:
    """Sum the bytes of denied requests per day. Days without denials are omitted."""
    return _aggregate_by_day(
        rows.filter(is_denied()), sum_traffic().alias("denied_traffic")
    )


def denied_or_hit_traffic_by_day(rows: DataFrame) -> DataFrame:
    """Sum the bytes saved by cache hits and denials per day. Days with neither are omitted."""
    return _aggregate_by_day(
        rows.filter(is_saved()), sum_traffic().alias("saved_traffic_bytes")
    )


def traffic_savings_by_day(rows: DataFrame) -> DataFrame:
    """Compare saved and total traffic for each non-null day that has a hit or a denial."""
    return (
        with_weights(rows)
        .filter("date_day IS NOT NULL")
        .groupBy("date_day")
        .agg(
            sum_traffic().alias("total_traffic"),
            *_savings_columns(),
            F.bool_or(is_saved()).alias("saved"),
        )
        .filter("saved")
        .drop("saved")
    )


def hit_ratios_by_day_raw(rows: DataFrame, client: str | None = None) -> DataFrame:
    """Return hits as a percentage of daily requests and bytes; null if undefined or without hits.

    With `client`, each client's hits are divided by the whole day's totals, giving its
    contribution to the daily ratios. The ratios are null for a null day or client.
    """
    return _hit_ratios(rows, client).orderBy(_key(client))


def hit_ratios_by_day(rows: DataFrame, client: str | None = None) -> DataFrame:
    """Like `hit_ratios_by_day_raw`, but unsorted and with null ratios replaced by 0."""
    return _hit_ratios(rows, client).fillna(0.0, _RATIO_COLUMNS)


def totals_and_hit_ratios_by_day(rows: DataFrame) -> DataFrame:
    """Return `hit_ratios_by_day` plus daily request and traffic totals. Supports streaming."""
    totals = [
        count_requests().alias("total_requests"),
        sum_traffic().alias("total_traffic"),
    ]
    return (
        with_weights(rows)
        .groupBy("date_day")
        .agg(*totals, *_daily_ratio_columns())
        .fillna(0.0, _RATIO_COLUMNS)
    )


def daily_report(rows: DataFrame) -> DataFrame:
    """Combine the day-level reports into one table, computed in a single pass."""
    return (
        with_weights(rows)
        .groupBy("date_day")
        .agg(
            count_requests().alias("total_requests"),
            count_requests(is_hit()).alias("hit_requests"),
            count_requests(is_miss()).alias("miss_requests"),
            sum_traffic().alias("total_traffic"),
            *_daily_ratio_columns(),
            *_savings_columns(),
        )
        .fillna(0, ["hit_requests", "miss_requests", *_RATIO_COLUMNS])
    )


def most_requested_domains(
    rows: DataFrame, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the top domains by request count, breaking ties by name in ascending order."""
    counts = _domain_requests(rows)
    return counts.orderBy(F.desc("num_requests"), "request_url").limit(limit)


def highest_traffic_domains(
    rows: DataFrame, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the top domains by traffic, breaking ties by name in ascending order."""
    traffic = _domain_traffic(rows)
    return traffic.orderBy(F.desc("traffic_bytes"), "request_url").limit(limit)


def most_requested_domains_by_day(
    rows: DataFrame, more_than: int = BUSY_REQUESTS_THRESHOLD
) -> DataFrame:
    """Return each day's domains with more than `more_than` requests, by descending count."""
    top_domains = _domain_requests(rows, "date_day").filter(
        F.col("num_requests") > more_than
    )
    return top_domains.orderBy("date_day", F.desc("num_requests"), "request_url")


def highest_traffic_domains_by_day(
    rows: DataFrame, more_than: int = BUSY_BYTES_THRESHOLD
) -> DataFrame:
    """Return each day's domains with more than `more_than` bytes, by descending traffic."""
    top_domains = _domain_traffic(rows, "date_day").filter(
        F.col("traffic_bytes") > more_than
    )
    return top_domains.orderBy("date_day", F.desc("traffic_bytes"), "request_url")


def standard_reports() -> dict[str, Report]:
    """Return all 27 reports, keyed by name."""
    return {"last_100_queries": last_queries, **additive_reports()}


def additive_reports(**thresholds: int) -> dict[str, Report]:
    """Return the 26 reports that can run on summaries, keyed by name.

    `thresholds` are forwarded to `reports_by_grain`.
    """
    families = reports_by_grain(**thresholds).values()
    return {name: report for family in families for name, report in family.items()}


def reports_by_grain(
    busy_requests: int = BUSY_REQUESTS_THRESHOLD, busy_bytes: int = BUSY_BYTES_THRESHOLD
) -> dict[tuple[str, ...], dict[str, Report]]:
    """Return the additive reports, grouped by the summary grain they require."""
    return {
        DAY_GRAIN: {
            "requests_by_day": requests_by_day,
            "total_traffic_by_day": total_traffic_by_day,
            "hit_requests_by_day": hit_requests_by_day,
            "miss_requests_by_day": miss_requests_by_day,
            "hit_traffic_by_day": hit_traffic_by_day,
            "hit_ratios_by_day_raw": hit_ratios_by_day_raw,
            "hit_ratios_by_day": hit_ratios_by_day,
            "denied_traffic_by_day": denied_traffic_by_day,
            "denied_or_hit_traffic_by_day": denied_or_hit_traffic_by_day,
            "traffic_savings_by_day": traffic_savings_by_day,
        },
        ADDRESS_GRAIN: _client_reports("ipaddr", ADDRESS_COLUMN),
        USER_GRAIN: _client_reports("username", USER_COLUMN),
        DOMAIN_GRAIN: {
            "most_requested_domains": most_requested_domains,
            "highest_traffic_domains": highest_traffic_domains,
            "most_requested_domains_by_day": partial(
                most_requested_domains_by_day, more_than=busy_requests
            ),
            "highest_traffic_domains_by_day": partial(
                highest_traffic_domains_by_day, more_than=busy_bytes
            ),
        },
    }


def _client_reports(label: str, client: str) -> dict[str, Report]:
    reports = {
        f"cache_clients_by_day_{label}": cache_clients_by_day,
        f"total_traffic_by_day_by_client_{label}": total_traffic_by_day,
        f"hit_traffic_by_day_by_client_{label}": hit_traffic_by_day,
        f"hit_requests_by_day_by_client_{label}": hit_requests_by_day,
        f"hit_ratios_by_day_by_client_{label}_raw": hit_ratios_by_day_raw,
        f"hit_ratios_by_day_by_client_{label}": hit_ratios_by_day,
    }
    return {name: partial(report, client=client) for name, report in reports.items()}


def _key(client: str | None) -> list[str]:
    return ["date_day", client] if client else ["date_day"]


def _aggregate_by_day(
    rows: DataFrame, measure: Column, client: str | None = None
) -> DataFrame:
    return with_weights(rows).groupBy(_key(client)).agg(measure).orderBy(_key(client))


def _savings_columns() -> list[Column]:
    saved_bytes = sum_traffic(is_saved())
    return [
        saved_bytes.alias("saved_traffic_bytes"),
        percent(saved_bytes, sum_traffic()).alias("saved_bytes_percent"),
    ]


def _daily_ratio_columns() -> list[Column]:
    hit_filter = is_hit() & F.col("date_day").isNotNull()
    return [
        percent(count_requests(hit_filter), count_requests()).alias(
            "request_hit_ratio"
        ),
        percent(sum_traffic(hit_filter), sum_traffic()).alias("byte_hit_ratio"),
    ]


def _hit_ratios(rows: DataFrame, client: str | None) -> DataFrame:
    rows = with_weights(rows)
    if client is None:
        return rows.groupBy("date_day").agg(*_daily_ratio_columns())
    hit_filter = is_hit() & F.col(client).isNotNull() & F.col("date_day").isNotNull()
    measures = {
        "hits": count_requests(hit_filter),
        "hit_bytes": sum_traffic(hit_filter),
        "n": count_requests(),
        "bytes": sum_traffic(),
    }
    return aggregate_with_daily_totals(rows, client, measures).select(
        "date_day",
        client,
        percent("hits", "day_n").alias("request_hit_ratio"),
        percent("hit_bytes", "day_bytes").alias("byte_hit_ratio"),
    )


def _domain_requests(rows: DataFrame, *group_keys: str) -> DataFrame:
    return (
        with_weights(rows)
        .groupBy(*group_keys, "request_url")
        .agg(count_requests().alias("num_requests"))
    )


def _domain_traffic(rows: DataFrame, *group_keys: str) -> DataFrame:
    total_bytes = sum_traffic()
    return (
        with_weights(rows)
        .groupBy(*group_keys, "request_url")
        .agg(
            total_bytes.alias("traffic_bytes"),
            (total_bytes / 1024).alias("traffic_kb"),
            (total_bytes / 1024**2).alias("traffic_mb"),
        )
    )
