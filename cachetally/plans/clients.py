"""Reports on the client IP addresses in a data folder's access log."""

from pyspark.sql import DataFrame, SparkSession

from cachetally.reports import clients
from cachetally.sources.datasets import access_log


def client_own_hit_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each client's daily hit ratios with the overall one to find poorly served clients."""
    return clients.client_own_hit_ratios(access_log(spark, folder))


CLIENT_OWN_HIT_RATIOS_SQL = """
    SELECT date_day, client_src_ip_addr,
        count(*) AS total_requests,
        avg(hit) * 100 AS request_hit_ratio,
        sum(hit * size) / nullif(sum(size), 0) * 100 AS byte_hit_ratio,
        any_value(day_share) * 100 AS day_request_hit_ratio
    FROM (
        SELECT *, coalesce(reply_size, 0) AS size,
            if(ends_with(request_status, 'HIT'), 1, 0) AS hit,
            avg(hit) OVER (PARTITION BY date_day) AS day_share
        FROM access_log)
    WHERE date_day IS NOT NULL AND client_src_ip_addr IS NOT NULL
    GROUP BY ALL
"""


def active_clients_rolling_week(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily active, rolling 7-day active and new clients for each day."""
    return clients.active_clients_rolling_week(access_log(spark, folder))


ACTIVE_CLIENTS_ROLLING_WEEK_SQL = """
    WITH visits AS (
        SELECT DISTINCT date_day AS day, client_src_ip_addr AS client,
            min(date_day) OVER (PARTITION BY client_src_ip_addr) AS first_day
        FROM access_log WHERE date_day IS NOT NULL AND client_src_ip_addr IS NOT NULL)
    SELECT date_day,
        count(*) FILTER (day = date_day) AS clients_day,
        count(DISTINCT client) AS clients_week,
        count(*) FILTER (first_day = date_day) AS clients_new
    FROM (SELECT DISTINCT day AS date_day FROM visits)
    JOIN visits ON day BETWEEN date_day - 6 AND date_day
    GROUP BY date_day
"""


def client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's browsing sessions, split on inactivity gaps of more than 30 minutes."""
    return clients.client_sessions(access_log(spark, folder))


CLIENT_SESSIONS_SQL = """
    WITH marked AS (
        SELECT *, if(time_since_epoch - lag(time_since_epoch) OVER in_order <= 1800, 0, 1) AS opens
        FROM access_log WHERE client_src_ip_addr IS NOT NULL AND time_since_epoch IS NOT NULL
        WINDOW in_order AS (PARTITION BY client_src_ip_addr ORDER BY time_since_epoch)),
    numbered AS (
        SELECT *, sum(opens) OVER (PARTITION BY client_src_ip_addr ORDER BY time_since_epoch) AS nth
        FROM marked)
    SELECT client_src_ip_addr,
        min(time_since_epoch) AS session_start,
        max(time_since_epoch) AS session_end,
        count(*) AS total_requests,
        count(*) FILTER (ends_with(request_status, 'HIT')) AS hit_requests,
        coalesce(sum(reply_size), 0)::BIGINT AS total_traffic,
        count(DISTINCT request_url) AS domains
    FROM numbered GROUP BY client_src_ip_addr, nth
"""


def auth_challenge_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count auth challenges per day and client, and those with no authenticated follow-up."""
    return clients.auth_challenge_outcomes(access_log(spark, folder))


AUTH_CHALLENGE_OUTCOMES_SQL = """
    WITH timed AS (
        SELECT *, (request_status = 'TCP_DENIED' AND http_status_code = '407') IS TRUE AS challenge
        FROM access_log WHERE client_src_ip_addr IS NOT NULL AND time_since_epoch IS NOT NULL),
    asked AS (
        SELECT *, EXISTS (
            FROM timed a
            WHERE NOT a.challenge AND a.username NOT IN ('-', '')
                AND a.client_src_ip_addr = c.client_src_ip_addr
                AND a.request_url IS NOT DISTINCT FROM c.request_url
                AND a.time_since_epoch - c.time_since_epoch BETWEEN 0 AND 5) AS answered
        FROM timed c WHERE challenge)
    SELECT date_day, client_src_ip_addr,
        count(*) AS challenges, count(*) FILTER (NOT answered) AS unanswered
    FROM asked GROUP BY ALL
"""


def polling_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Find clients that poll a domain at a fixed interval, which indicates automated traffic."""
    return clients.polling_clients(access_log(spark, folder))


POLLING_CLIENTS_SQL = """
    WITH pauses AS (
        SELECT client_src_ip_addr, request_url,
            round(time_since_epoch - lag(time_since_epoch) OVER in_order)::BIGINT AS pause
        FROM access_log
        WINDOW in_order AS (PARTITION BY client_src_ip_addr, request_url ORDER BY time_since_epoch)
        QUALIFY pause >= 10),
    periods AS (
        SELECT DISTINCT client_src_ip_addr, request_url, pause + unnest([-1, 0, 1]) AS period
        FROM pauses)
    FROM (
        SELECT client_src_ip_addr, request_url, period AS period_seconds,
            count(*) FILTER (abs(pause - period) <= 1) AS beats,
            beats / count(*) * 100 AS percent_of_pauses
        FROM periods JOIN pauses USING (client_src_ip_addr, request_url)
        GROUP BY client_src_ip_addr, request_url, period
        QUALIFY 1 = row_number() OVER (
            PARTITION BY client_src_ip_addr, request_url
            ORDER BY beats DESC, count(*) FILTER (pause = period) DESC, period DESC))
    WHERE beats >= 20 AND percent_of_pauses >= 50
"""
