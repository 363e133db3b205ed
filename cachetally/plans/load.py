"""Proxy load and latency reports for a data folder's access log."""

from pyspark.sql import DataFrame, SparkSession

from cachetally.plans.shared_sql import HISTORY_SQL, OUTCOME_SQL
from cachetally.reports import bandwidth, load, standard
from cachetally.sources.datasets import access_log, read_full_history


def daily_cache_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return one dashboard row per day: outcomes, traffic, distinct clients and top domain."""
    return load.daily_cache_overview(access_log(spark, folder))


DAILY_CACHE_OVERVIEW_SQL = f"""
    SELECT date_day,
        count(*) AS total_requests,
        count(*) FILTER (outcome = 'hit') AS hit_requests,
        count(*) FILTER (outcome = 'miss') AS miss_requests,
        count(*) FILTER (outcome = 'denied') AS denied_requests,
        count(*) FILTER (outcome = 'other') AS other_requests,
        coalesce(sum(reply_size), 0)::BIGINT AS total_traffic,
        coalesce(sum(reply_size) FILTER (outcome IN ('hit', 'denied')), 0)::BIGINT
            AS saved_traffic_bytes,
        count(DISTINCT client_src_ip_addr) AS addresses,
        count(DISTINCT username) AS usernames,
        count(DISTINCT request_url) AS domains,
        first(request_url ORDER BY domain_rows DESC, request_url) AS top_domain
    FROM (
        SELECT *, {OUTCOME_SQL} AS outcome,
            count(request_url) OVER (PARTITION BY date_day, request_url) AS domain_rows
        FROM access_log)
    GROUP BY date_day
"""


def hit_ratios_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily totals and hit ratios over the log and the summary of its purged rows."""
    return standard.totals_and_hit_ratios_by_day(read_full_history(spark, folder))


HIT_RATIOS_FULL_HISTORY_SQL = f"""
    SELECT date_day, sum(n)::BIGINT AS total_requests, sum(bytes)::BIGINT AS total_traffic,
        coalesce(sum(n) FILTER (hit) / nullif(sum(n), 0) * 100, 0) AS request_hit_ratio,
        coalesce(sum(bytes) FILTER (hit) / nullif(sum(bytes), 0) * 100, 0) AS byte_hit_ratio
    FROM (
        SELECT *, date_day IS NOT NULL AND ends_with(request_status, 'HIT') AS hit
        FROM ({HISTORY_SQL}))
    GROUP BY date_day
"""


def traffic_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate requests and traffic by outcome, method and media type, with cube subtotals."""
    return load.traffic_breakdown(access_log(spark, folder))


TRAFFIC_BREAKDOWN_SQL = f"""
    SELECT grouping(outcome, request_method, media_type)::INTEGER AS total_level,
        outcome, request_method, media_type,
        count(*) AS total_requests, coalesce(sum(reply_size), 0)::BIGINT AS total_traffic
    FROM (
        SELECT *, {OUTCOME_SQL} AS outcome,
            translate(regexp_extract(mime_type, '^[^/]*'),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS media_type
        FROM access_log)
    GROUP BY CUBE (outcome, request_method, media_type)
    HAVING count(*) > 0
"""


def fetch_routes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily fetches by route to assess parent and sibling cache effectiveness."""
    return load.fetch_routes_by_day(access_log(spark, folder))


FETCH_ROUTES_BY_DAY_SQL = """
    SELECT date_day, if(timed_out, hier_status[9:], hier_status) AS route,
        count(*) AS total_requests,
        coalesce(sum(reply_size), 0)::BIGINT AS total_traffic,
        avg(response_time) AS mean_ms,
        count(*) FILTER (http_status_code GLOB '5[0-9][0-9]') AS server_errors,
        count(*) FILTER (timed_out) AS peer_timeouts
    FROM (SELECT *, starts_with(hier_status, 'TIMEOUT_') AS timed_out FROM access_log)
    WHERE hier_status IS DISTINCT FROM 'NONE' GROUP BY ALL
"""


def hourly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute load and hit ratio per hour of the week, for capacity planning and maintenance."""
    return load.hourly_load_profile(access_log(spark, folder))


HOURLY_LOAD_PROFILE_SQL = """
    SELECT isodow(moment)::INTEGER AS day_of_week, hour(moment)::INTEGER AS hour_of_day,
        count(*) AS total_requests,
        coalesce(sum(reply_size), 0)::BIGINT AS total_traffic,
        avg(if(ends_with(request_status, 'HIT'), 1, 0)) * 100 AS request_hit_ratio,
        count(DISTINCT moment::DATE) AS active_days,
        max(in_this_hour) AS busiest_requests
    FROM (
        SELECT *, make_timestamp(floor(time_since_epoch)::BIGINT * 1000000) AS moment,
            count(*) OVER (PARTITION BY moment::DATE, hour(moment)) AS in_this_hour
        FROM access_log WHERE time_since_epoch IS NOT NULL)
    GROUP BY ALL
"""


def peak_load_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak request rate and peak request concurrency per day."""
    return load.peak_load_by_day(access_log(spark, folder))


PEAK_LOAD_BY_DAY_SQL = """
    WITH timed AS (
        SELECT (time_since_epoch::DECIMAL(30, 3) * 1000)::BIGINT AS ms, response_time
        FROM access_log WHERE time_since_epoch IS NOT NULL),
    rates AS (
        SELECT floor(second / 86400)::BIGINT AS day, max(n) AS peak_per_second,
            first(second ORDER BY n DESC, second) AS peak_second
        FROM (SELECT floor(ms / 1000)::BIGINT AS second, count(*) AS n FROM timed GROUP BY ALL)
        GROUP BY ALL),
    changes AS (
        SELECT ms - response_time AS ms, 1 AS change FROM timed WHERE response_time > 0
        UNION ALL SELECT ms, -1 FROM timed WHERE response_time > 0
        UNION ALL SELECT day * 86400000, 0 FROM rates),
    levels AS (
        SELECT floor(ms / 86400000)::BIGINT AS day, sum(change) OVER (ORDER BY ms) AS in_flight
        FROM changes)
    SELECT DATE '1970-01-01' + day::INTEGER AS date_day, peak_per_second, peak_second,
        max(in_flight)::BIGINT AS peak_in_flight
    FROM rates JOIN levels USING (day) GROUP BY ALL
"""


def response_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact response-time percentiles per day and outcome to show cache hit speedup."""
    return load.response_time_percentiles(access_log(spark, folder))


RESPONSE_TIME_PERCENTILES_SQL = f"""
    SELECT date_day, outcome, n AS timed_requests, list_avg(times) AS mean_ms,
        times[(50 * n + 99) // 100] AS p50_ms,
        times[(95 * n + 99) // 100] AS p95_ms,
        times[(99 * n + 99) // 100] AS p99_ms,
        times[n] AS max_ms
    FROM (
        SELECT date_day, {OUTCOME_SQL} AS outcome, count(*) AS n,
            list(response_time ORDER BY response_time) AS times
        FROM access_log WHERE response_time IS NOT NULL GROUP BY ALL)
"""


def failing_upstream_servers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily failure rate and longest failure streak of upstreams with 5xx errors."""
    return load.failing_upstream_servers(access_log(spark, folder))


FAILING_UPSTREAM_SERVERS_SQL = """
    WITH replies AS (
        SELECT date_day, server_ip_addr, (http_status_code GLOB '5[0-9][0-9]') IS TRUE AS failed,
            row_number() OVER (PARTITION BY date_day, server_ip_addr ORDER BY time_since_epoch, id)
                - row_number() OVER (
                    PARTITION BY date_day, server_ip_addr, failed ORDER BY time_since_epoch, id
                ) AS run
        FROM access_log
        WHERE date_day IS NOT NULL AND time_since_epoch IS NOT NULL AND server_ip_addr <> '-')
    SELECT date_day, server_ip_addr,
        sum(n)::BIGINT AS total_requests,
        (sum(n) FILTER (failed))::BIGINT AS failures,
        sum(n) FILTER (failed) / sum(n) * 100 AS failure_percent,
        max(n) FILTER (failed) AS longest_run
    FROM (SELECT *, count(*) AS n FROM replies GROUP BY ALL)
    GROUP BY ALL HAVING bool_or(failed)
"""


def uplink_bandwidth_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Compute p95 and peak bandwidth per day and month, with and without the cache."""
    return bandwidth.uplink_bandwidth_saved(access_log(spark, folder))


UPLINK_BANDWIDTH_SAVED_SQL = """
    WITH replies AS (
        SELECT reply_size, greatest(response_time, 1) AS ms,
            (time_since_epoch::DECIMAL(20, 3) * 1000)::BIGINT - greatest(response_time, 0) AS start,
            (ends_with(request_status, 'HIT') OR request_status = 'TCP_DENIED') IS TRUE AS saved
        FROM access_log WHERE reply_size > 0 AND time_since_epoch BETWEEN 0 AND 250000000000),
    flows AS (
        SELECT slot, saved, reply_size / ms * 8 / 300
            * (least(start + ms, (slot + 1) * 300000) - greatest(start, slot * 300000)) AS rate
        FROM (
            SELECT *, unnest(generate_series(
                floor(start / 300000)::BIGINT, floor((start + ms - 1) / 300000)::BIGINT)) AS slot
            FROM replies)),
    rates AS (
        SELECT slot, DATE '1970-01-01' + floor(slot / 288)::INTEGER AS day,
            sum(rate) AS client, sum(rate) FILTER (NOT saved) AS uplink
        FROM flows GROUP BY ALL),
    periods AS (
        SELECT 'day' AS period, day AS period_start, day AS last_day FROM rates
        UNION SELECT 'month', date_trunc('month', day)::DATE, last_day(day) FROM rates),
    slots AS (
        SELECT period, period_start, unnest(range(
            (period_start - DATE '1970-01-01') * 288, (last_day + 1 - DATE '1970-01-01') * 288
        )) AS slot
        FROM periods)
    SELECT period, period_start,
        quantile_disc(coalesce(client, 0), 0.95) AS client_p95_bps,
        quantile_disc(coalesce(uplink, 0), 0.95) AS uplink_p95_bps,
        max(client) AS client_peak_bps, max(coalesce(uplink, 0)) AS uplink_peak_bps
    FROM slots LEFT JOIN rates USING (slot) GROUP BY ALL
"""
