"""The 27 standard reports on a data folder's log."""

from pyspark.sql import DataFrame, SparkSession

from cachetally.reports import standard
from cachetally.schema import ADDRESS_COLUMN, USER_COLUMN
from cachetally.sources.datasets import access_log

_HIT = "ends_with(request_status, 'HIT')"
_DENIED = "request_status = 'TCP_DENIED'"
_BYTES = "sum(reply_size)::BIGINT"
_SIZES = f"{_BYTES} AS traffic_bytes, {_BYTES} / 1024 AS traffic_kb, {_BYTES} / 2^20 AS traffic_mb"


def _totals_sql(columns: str, predicate: str = "true") -> str:
    return f"SELECT date_day, {columns} FROM access_log WHERE {predicate} GROUP BY ALL"


def _ratios_sql(client: str | None = None, undefined: str = "NULL") -> str:
    group_key = f"date_day, {client}" if client else "date_day"
    totals = f"count(*) AS n, {_BYTES} AS bytes FROM access_log"
    return f"""
        SELECT {group_key},
            coalesce(hits.n / days.n * 100, {undefined}) AS request_hit_ratio,
            coalesce(hits.bytes / nullif(days.bytes, 0) * 100, {undefined}) AS byte_hit_ratio
        FROM (SELECT DISTINCT {group_key} FROM access_log)
        LEFT JOIN (SELECT {group_key}, {totals} WHERE {_HIT} GROUP BY ALL) hits USING ({group_key})
        LEFT JOIN (SELECT date_day, {totals} GROUP BY ALL) days USING (date_day)
    """


def last_100_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most recently ingested requests."""
    return standard.last_queries(access_log(spark, folder))


LAST_100_QUERIES_SQL = "FROM access_log QUALIFY rank() OVER (ORDER BY id DESC) <= 100"


def requests_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per day."""
    return standard.requests_by_day(access_log(spark, folder))


REQUESTS_BY_DAY_SQL = _totals_sql("count(*) AS total_requests")


def total_traffic_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sum bytes sent to clients per day."""
    return standard.total_traffic_by_day(access_log(spark, folder))


TOTAL_TRAFFIC_BY_DAY_SQL = _totals_sql(f"{_BYTES} AS total_traffic")


def hit_requests_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count cache hits per day."""
    return standard.hit_requests_by_day(access_log(spark, folder))


HIT_REQUESTS_BY_DAY_SQL = _totals_sql("count(*) AS hit_requests", _HIT)


def miss_requests_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count cache misses per day."""
    return standard.miss_requests_by_day(access_log(spark, folder))


MISS_REQUESTS_BY_DAY_SQL = _totals_sql(
    "count(*) AS miss_requests", "ends_with(request_status, 'MISS')"
)


def hit_traffic_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sum bytes served from cache per day."""
    return standard.hit_traffic_by_day(access_log(spark, folder))


HIT_TRAFFIC_BY_DAY_SQL = _totals_sql(f"{_BYTES} AS hit_traffic", _HIT)


def hit_ratios_by_day_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily request and byte hit ratios, with null for days without hits."""
    return standard.hit_ratios_by_day_raw(access_log(spark, folder))


HIT_RATIOS_BY_DAY_RAW_SQL = _ratios_sql()


def hit_ratios_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily request and byte hit ratios, filling nulls with 0."""
    return standard.hit_ratios_by_day(access_log(spark, folder))


HIT_RATIOS_BY_DAY_SQL = _ratios_sql(undefined="0")


def denied_traffic_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sum bytes for denied requests per day."""
    return standard.denied_traffic_by_day(access_log(spark, folder))


DENIED_TRAFFIC_BY_DAY_SQL = _totals_sql(f"{_BYTES} AS denied_traffic", _DENIED)


def denied_or_hit_traffic_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sum bytes per day for cache hits and denied requests, which need no upstream fetch."""
    return standard.denied_or_hit_traffic_by_day(access_log(spark, folder))


DENIED_OR_HIT_TRAFFIC_BY_DAY_SQL = _totals_sql(
    f"{_BYTES} AS saved_traffic_bytes", f"{_HIT} OR {_DENIED}"
)


def traffic_savings_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total traffic, saved traffic and percentage saved per day."""
    return standard.traffic_savings_by_day(access_log(spark, folder))


TRAFFIC_SAVINGS_BY_DAY_SQL = f"""
    SELECT *, saved_traffic_bytes / nullif(total_traffic, 0) * 100 AS saved_bytes_percent
    FROM ({TOTAL_TRAFFIC_BY_DAY_SQL}) JOIN ({DENIED_OR_HIT_TRAFFIC_BY_DAY_SQL}) USING (date_day)
"""


def cache_clients_by_day_ipaddr(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct client IPs per day."""
    return standard.cache_clients_by_day(access_log(spark, folder), ADDRESS_COLUMN)


CACHE_CLIENTS_BY_DAY_IPADDR_SQL = (
    f"SELECT DISTINCT date_day, {ADDRESS_COLUMN} FROM access_log"
)


def total_traffic_by_day_by_client_ipaddr(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Sum bytes per day and client IP."""
    return standard.total_traffic_by_day(access_log(spark, folder), ADDRESS_COLUMN)


TOTAL_TRAFFIC_BY_DAY_BY_CLIENT_IPADDR_SQL = _totals_sql(
    f"{ADDRESS_COLUMN}, {_BYTES} AS total_traffic"
)


def hit_traffic_by_day_by_client_ipaddr(spark: SparkSession, folder: str) -> DataFrame:
    """Sum bytes served from cache per day and client IP."""
    return standard.hit_traffic_by_day(access_log(spark, folder), ADDRESS_COLUMN)


HIT_TRAFFIC_BY_DAY_BY_CLIENT_IPADDR_SQL = _totals_sql(
    f"{ADDRESS_COLUMN}, {_BYTES} AS hit_traffic", _HIT
)


def hit_requests_by_day_by_client_ipaddr(spark: SparkSession, folder: str) -> DataFrame:
    """Count cache hits per day and client IP."""
    return standard.hit_requests_by_day(access_log(spark, folder), ADDRESS_COLUMN)


HIT_REQUESTS_BY_DAY_BY_CLIENT_IPADDR_SQL = _totals_sql(
    f"{ADDRESS_COLUMN}, count(*) AS hit_requests", _HIT
)


def hit_ratios_by_day_by_client_ipaddr_raw(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Compute each client IP's contribution to the daily hit ratios, or null if it has no hits."""
    return standard.hit_ratios_by_day_raw(access_log(spark, folder), ADDRESS_COLUMN)


HIT_RATIOS_BY_DAY_BY_CLIENT_IPADDR_RAW_SQL = _ratios_sql(ADDRESS_COLUMN)


def hit_ratios_by_day_by_client_ipaddr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each client IP's contribution to the daily hit ratios, filling nulls with 0."""
    return standard.hit_ratios_by_day(access_log(spark, folder), ADDRESS_COLUMN)


HIT_RATIOS_BY_DAY_BY_CLIENT_IPADDR_SQL = _ratios_sql(ADDRESS_COLUMN, undefined="0")


def cache_clients_by_day_username(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct users per day."""
    return standard.cache_clients_by_day(access_log(spark, folder), USER_COLUMN)


CACHE_CLIENTS_BY_DAY_USERNAME_SQL = (
    f"SELECT DISTINCT date_day, {USER_COLUMN} FROM access_log"
)


def total_traffic_by_day_by_client_username(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Sum bytes per day and user."""
    return standard.total_traffic_by_day(access_log(spark, folder), USER_COLUMN)


TOTAL_TRAFFIC_BY_DAY_BY_CLIENT_USERNAME_SQL = _totals_sql(
    f"{USER_COLUMN}, {_BYTES} AS total_traffic"
)


def hit_traffic_by_day_by_client_username(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Sum bytes served from cache per day and user."""
    return standard.hit_traffic_by_day(access_log(spark, folder), USER_COLUMN)


HIT_TRAFFIC_BY_DAY_BY_CLIENT_USERNAME_SQL = _totals_sql(
    f"{USER_COLUMN}, {_BYTES} AS hit_traffic", _HIT
)


def hit_requests_by_day_by_client_username(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Count cache hits per day and user."""
    return standard.hit_requests_by_day(access_log(spark, folder), USER_COLUMN)


HIT_REQUESTS_BY_DAY_BY_CLIENT_USERNAME_SQL = _totals_sql(
    f"{USER_COLUMN}, count(*) AS hit_requests", _HIT
)


def hit_ratios_by_day_by_client_username_raw(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Compute each user's contribution to the daily hit ratios, or null if they have no hits."""
    return standard.hit_ratios_by_day_raw(access_log(spark, folder), USER_COLUMN)


HIT_RATIOS_BY_DAY_BY_CLIENT_USERNAME_RAW_SQL = _ratios_sql(USER_COLUMN)


def hit_ratios_by_day_by_client_username(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's contribution to the daily hit ratios, filling nulls with 0."""
    return standard.hit_ratios_by_day(access_log(spark, folder), USER_COLUMN)


HIT_RATIOS_BY_DAY_BY_CLIENT_USERNAME_SQL = _ratios_sql(USER_COLUMN, undefined="0")


def most_requested_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 domains by request count."""
    return standard.most_requested_domains(access_log(spark, folder))


MOST_REQUESTED_DOMAINS_SQL = """
    SELECT request_url, count(*) AS num_requests FROM access_log GROUP BY request_url
    QUALIFY rank() OVER (ORDER BY num_requests DESC, request_url NULLS FIRST) <= 100
"""


def highest_traffic_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 domains by traffic."""
    return standard.highest_traffic_domains(access_log(spark, folder))


HIGHEST_TRAFFIC_DOMAINS_SQL = f"""
    SELECT request_url, {_SIZES} FROM access_log GROUP BY request_url
    QUALIFY rank() OVER (ORDER BY traffic_bytes DESC NULLS LAST, request_url NULLS FIRST) <= 100
"""


def most_requested_domains_by_day(
    spark: SparkSession, folder: str, more_than: int = standard.BUSY_REQUESTS_THRESHOLD
) -> DataFrame:
    """Return domains whose daily request count exceeds `more_than`."""
    return standard.most_requested_domains_by_day(access_log(spark, folder), more_than)


MOST_REQUESTED_DOMAINS_BY_DAY_SQL = f"FROM ({_totals_sql('request_url, count(*) AS num_requests')}) WHERE num_requests > 100"


def highest_traffic_domains_by_day(
    spark: SparkSession, folder: str, more_than: int = standard.BUSY_BYTES_THRESHOLD
) -> DataFrame:
    """Return domains whose daily traffic exceeds `more_than` bytes."""
    return standard.highest_traffic_domains_by_day(access_log(spark, folder), more_than)


HIGHEST_TRAFFIC_DOMAINS_BY_DAY_SQL = (
    f"FROM ({_totals_sql(f'request_url, {_SIZES}')}) WHERE traffic_bytes > 5000000"
)
