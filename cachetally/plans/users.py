"""Per-user reports over a data folder's log."""

from pyspark.sql import DataFrame, SparkSession

from cachetally.plans.shared_sql import HISTORY_SQL
from cachetally.reports import users
from cachetally.sources.datasets import access_log, read_full_history


def monthly_usage_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly usage per user over the full history, for quotas and cost allocation."""
    return users.monthly_usage_by_user(read_full_history(spark, folder))


MONTHLY_USAGE_BY_USER_SQL = f"""
    SELECT *,
        total_traffic / nullif(sum(total_traffic) OVER (PARTITION BY month_start), 0) * 100
            AS traffic_percent,
        rank() OVER (PARTITION BY month_start ORDER BY total_traffic DESC) AS traffic_rank
    FROM (
        SELECT date_trunc('month', date_day)::DATE AS month_start, username,
            sum(n)::BIGINT AS total_requests,
            coalesce(sum(bytes), 0)::BIGINT AS total_traffic,
            coalesce(sum(bytes) FILTER (
                (ends_with(request_status, 'HIT') OR request_status = 'TCP_DENIED') IS NOT TRUE
            ), 0)::BIGINT AS fetched_traffic
        FROM ({HISTORY_SQL}) WHERE date_day IS NOT NULL GROUP BY ALL)
"""


def quota_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request at which each user's monthly traffic first exceeded 50,000,000 bytes."""
    return users.quota_crossings(access_log(spark, folder))


QUOTA_CROSSINGS_SQL = """
    SELECT DISTINCT ON (month_start, username) *
    FROM (
        SELECT date_trunc('month', date_day)::DATE AS month_start, username, time_since_epoch, id,
            (sum(reply_size) OVER (account ORDER BY time_since_epoch, id))::BIGINT
                AS traffic_by_then,
            (sum(reply_size) OVER account)::BIGINT AS month_traffic
        FROM access_log
        WHERE username NOT IN ('-', '') AND date_day IS NOT NULL AND time_since_epoch IS NOT NULL
        WINDOW account AS (PARTITION BY month_start, username))
    WHERE traffic_by_then > 50000000
    ORDER BY time_since_epoch, id
"""


def top_domains_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top five domains by traffic."""
    return users.top_domains_per_user(access_log(spark, folder))


TOP_DOMAINS_PER_USER_SQL = """
    SELECT username,
        (rank() OVER (PARTITION BY username ORDER BY traffic_bytes DESC, request_url))::INTEGER
            AS domain_rank,
        request_url, num_requests, traffic_bytes,
        traffic_bytes / nullif(sum(traffic_bytes) OVER (PARTITION BY username), 0) * 100
            AS traffic_percent
    FROM (
        SELECT username, request_url, count(*) AS num_requests,
            coalesce(sum(reply_size), 0)::BIGINT AS traffic_bytes
        FROM access_log WHERE username IS NOT NULL AND request_url IS NOT NULL GROUP BY ALL)
    QUALIFY domain_rank <= 5
"""


def attribute_anonymous_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute anonymous requests to their IP's last authenticated user (15-minute lookback)."""
    return users.attribute_anonymous_requests(access_log(spark, folder))


ATTRIBUTE_ANONYMOUS_REQUESTS_SQL = """
    SELECT a.id, a.client_src_ip_addr, a.time_since_epoch,
        s.username AS attributed_username, s.id AS source_id
    FROM (FROM access_log WHERE username = '-') a
    LEFT JOIN (FROM access_log WHERE username NOT IN ('-', '')) s
        ON s.client_src_ip_addr = a.client_src_ip_addr
        AND s.time_since_epoch BETWEEN a.time_since_epoch - 900 AND a.time_since_epoch
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY s.time_since_epoch DESC, s.id DESC) = 1
"""


def linked_client_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connected components of usernames linked by shared IP addresses."""
    return users.linked_client_identities(access_log(spark, folder))


LINKED_CLIENT_IDENTITIES_SQL = """
    WITH RECURSIVE pairs AS (
        SELECT DISTINCT client_src_ip_addr AS address, username FROM access_log
        WHERE client_src_ip_addr IS NOT NULL AND username NOT IN ('-', '')),
    private AS (FROM pairs QUALIFY count(*) OVER (PARTITION BY address) <= 10),
    links AS (
        SELECT DISTINCT a.username AS here, b.username AS there
        FROM private a JOIN private b USING (address)),
    reached AS (
        SELECT username, username AS here FROM pairs
        UNION
        SELECT username, there FROM reached JOIN links USING (here)),
    members AS (SELECT username, min(here) AS group_name FROM reached GROUP BY username),
    sizes AS (
        SELECT group_name, count(DISTINCT username) AS group_users,
            count(DISTINCT address) AS group_addresses
        FROM members LEFT JOIN private USING (username) GROUP BY group_name)
    FROM members JOIN sizes USING (group_name)
"""
