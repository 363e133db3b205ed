"""Replay a data folder's raw lines or log through the streaming jobs and return their output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachetally.jobs.command_rotation import build_rotation_report
from cachetally.jobs.fleet import compute_fleet_totals
from cachetally.jobs.log_table import DEFAULT_LOG_TABLE
from cachetally.jobs.rotation import DEFAULT_SUMMARY_TABLE
from cachetally.plans.ingest import INGEST_BY_PROXY_SETTINGS_SQL
from cachetally.plans.shared_sql import VALID_LINES_SQL
from cachetally.plans.standard import (
    HIT_RATIOS_BY_DAY_SQL,
    LAST_100_QUERIES_SQL,
    REQUESTS_BY_DAY_SQL,
)
from cachetally.plans.upkeep import ROTATE_ON_COMMAND_SQL
from cachetally.reports.standard import BUSY_BYTES_THRESHOLD, BUSY_REQUESTS_THRESHOLD
from cachetally.schema import LOG_SCHEMA, REQUEST_COLUMNS, SUMMARY_SCHEMA, SUMMARY_KEY
from cachetally.sources.datasets import access_log, proxy_settings, raw_lines
from cachetally.sources.warehouse import create_scratch_warehouse
from cachetally.streaming import ingest, reports, sessions
from cachetally.streaming.replay import replay


def stream_ingest_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the line stream with exactly-once semantics across restarts."""
    log_table = create_scratch_warehouse(spark).table(DEFAULT_LOG_TABLE)
    replay(
        raw_lines(spark, folder), "line_id", ingest.start_ingest, log_table, batches=3
    )
    return log_table.read().select("line_id", *LOG_SCHEMA.names)


STREAM_INGEST_RAW_LINES_SQL = f"""
    SELECT line_id, row_number() OVER (ORDER BY line_id) AS id, {", ".join(REQUEST_COLUMNS)}
    FROM ({VALID_LINES_SQL})
"""


def stream_drop_resent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the line stream, deduplicating resent lines, and return totals per proxy and day."""
    log_table = create_scratch_warehouse(spark).table(DEFAULT_LOG_TABLE)
    replay(
        raw_lines(spark, folder),
        "line_id",
        ingest.start_ingest_without_resent,
        log_table,
    )
    return (
        log_table.read()
        .groupBy("proxy", "date_day")
        .agg(
            F.count("*").alias("total_requests"),
            F.sum("reply_size").alias("total_traffic"),
        )
    )


STREAM_DROP_RESENT_LINES_SQL = f"""
    SELECT proxy, date_day, count(*) AS total_requests, sum(reply_size)::BIGINT AS total_traffic
    FROM (SELECT DISTINCT proxy, line, date_day, reply_size FROM ({VALID_LINES_SQL}))
    GROUP BY ALL
"""


def stream_ingest_by_proxy_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a fleet's line stream using each proxy's table, time zone and filter."""
    warehouse = create_scratch_warehouse(spark)
    read_settings = partial(proxy_settings, spark, folder)
    job = partial(ingest.start_fleet_ingest, read_settings=read_settings)
    replay(raw_lines(spark, folder), "line_id", job, warehouse)
    return compute_fleet_totals(warehouse, read_settings())


STREAM_INGEST_BY_PROXY_SETTINGS_SQL = INGEST_BY_PROXY_SETTINGS_SQL


def stream_rotate_on_command(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the line stream and roll up a proxy's rows when it sends a rotate command."""
    detail_table = create_scratch_warehouse(spark).table(DEFAULT_LOG_TABLE)
    replay(
        raw_lines(spark, folder), "line_id", ingest.start_rotating_ingest, detail_table
    )
    return build_rotation_report(detail_table)


STREAM_ROTATE_ON_COMMAND_SQL = ROTATE_ON_COMMAND_SQL


def stream_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a daily rollup of the line stream, assigning late lines to their event date."""
    summary_table = create_scratch_warehouse(spark).table(DEFAULT_SUMMARY_TABLE)
    replay(
        raw_lines(spark, folder), "line_id", reports.start_daily_rollup, summary_table
    )
    return summary_table.read().select(SUMMARY_SCHEMA.names)


STREAM_DAILY_ROLLUP_SQL = f"""
    SELECT {", ".join(SUMMARY_KEY)}, count(*) AS n, sum(reply_size)::BIGINT AS bytes
    FROM ({VALID_LINES_SQL}) GROUP BY ALL
"""


def stream_proxy_load_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate load per proxy over 15-minute windows sliding every five minutes."""
    report_table = create_scratch_warehouse(spark).table("proxy_load")
    replay(raw_lines(spark, folder), "line_id", reports.start_proxy_load, report_table)
    return report_table.read().drop("date_day")


STREAM_PROXY_LOAD_WINDOWS_SQL = f"""
    SELECT proxy, window_start, count(*) AS total_requests,
        count(*) FILTER (ends_with(request_status, 'HIT')) AS hit_requests,
        count(*) FILTER (request_status = 'TCP_DENIED') AS denied_requests,
        sum(reply_size)::BIGINT AS total_traffic
    FROM (
        SELECT *, (floor(time_since_epoch)::BIGINT // 300 - unnest([0, 1, 2])) * 300 AS window_start
        FROM ({VALID_LINES_SQL}))
    GROUP BY ALL
"""


def stream_hit_ratios_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily hit ratios as rows are appended to the log."""
    report_table = create_scratch_warehouse(spark).table("hit_ratios")
    log_df = access_log(spark, folder).select(
        "id", "date_day", "request_status", "reply_size"
    )
    replay(log_df, "id", reports.start_hit_ratios, report_table)
    return report_table.read()


STREAM_HIT_RATIOS_BY_DAY_SQL = f"""
    SELECT days.*, request_hit_ratio, byte_hit_ratio
    FROM ({REQUESTS_BY_DAY_SQL}) days
    JOIN ({HIT_RATIOS_BY_DAY_SQL}) ratios ON ratios.date_day IS NOT DISTINCT FROM days.date_day
"""


def stream_busy_domains(
    spark: SparkSession,
    folder: str,
    busy_requests: int = BUSY_REQUESTS_THRESHOLD,
    busy_bytes: int = BUSY_BYTES_THRESHOLD,
) -> DataFrame:
    """Maintain a live list of domains that exceed the daily request or traffic threshold."""
    report_table = create_scratch_warehouse(spark).table("busy_domains")
    log_df = access_log(spark, folder).select(
        "id", "date_day", "request_url", "reply_size"
    )
    job = partial(
        reports.start_busy_domains, busy_requests=busy_requests, busy_bytes=busy_bytes
    )
    replay(log_df, "id", job, report_table)
    return report_table.read().selectExpr("date_day", "* EXCEPT (date_day)")


STREAM_BUSY_DOMAINS_SQL = """
    SELECT date_day, request_url, count(*) AS num_requests,
        coalesce(sum(reply_size), 0)::BIGINT AS traffic_bytes,
        num_requests > 100 AS over_requests, traffic_bytes > 5000000 AS over_traffic
    FROM access_log GROUP BY date_day, request_url HAVING over_requests OR over_traffic
"""


def stream_last_100_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a live view of the 100 most recently ingested requests."""
    report_table = create_scratch_warehouse(spark).table("last_100_queries")
    replay(access_log(spark, folder), "id", reports.start_last_queries, report_table)
    return report_table.read().select(LOG_SCHEMA.names)


STREAM_LAST_100_QUERIES_SQL = LAST_100_QUERIES_SQL


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionise the log stream by authenticated user, merging sessions bridged by a late row."""
    sessions_table = create_scratch_warehouse(spark).table("user_sessions")
    log_df = access_log(spark, folder).select(
        "id", "username", "time_since_epoch", "reply_size"
    )
    replay(log_df, "id", sessions.start_user_sessions, sessions_table)
    return sessions_table.read().drop("date_day")


STREAM_USER_SESSIONS_SQL = """
    WITH marked AS (
        SELECT *, if(time_since_epoch - lag(time_since_epoch) OVER in_order <= 1800, 0, 1) AS opens
        FROM access_log WHERE username NOT IN ('-', '') AND time_since_epoch IS NOT NULL
        WINDOW in_order AS (PARTITION BY username ORDER BY time_since_epoch)),
    numbered AS (
        SELECT *, sum(opens) OVER (PARTITION BY username ORDER BY time_since_epoch) AS nth
        FROM marked)
    SELECT username, min(time_since_epoch) AS session_start, max(time_since_epoch) AS session_end,
        count(*) AS total_requests, coalesce(sum(reply_size), 0)::BIGINT AS total_traffic
    FROM numbered GROUP BY username, nth
"""
