"""Data quality reports for a data folder: line counts and missing, late or malformed records."""

from pyspark.sql import DataFrame, SparkSession

from cachetally.plans.shared_sql import DATA_LINES_SQL
from cachetally.reports import quality
from cachetally.schema import SUMMARY_KEY
from cachetally.sources.datasets import access_log, raw_lines, stored_rollup


def line_counts_by_command(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored, rejected and skipped lines per proxy and command."""
    return quality.line_counts_by_command(raw_lines(spark, folder))


LINE_COUNTS_BY_COMMAND_SQL = f"""
    SELECT proxy, substr(line, 1, 1) AS command,
        count(*) AS total_lines,
        count(*) FILTER (valid) AS stored_lines,
        count(*) FILTER (NOT valid) AS rejected_lines,
        count(*) FILTER (valid IS NULL) AS skipped_lines
    FROM raw_lines LEFT JOIN (SELECT line_id, valid FROM ({DATA_LINES_SQL})) USING (line_id)
    GROUP BY ALL
"""


def logging_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than ten minutes between logged requests, such as outages."""
    return quality.logging_gaps(access_log(spark, folder))


LOGGING_GAPS_SQL = """
    SELECT *, ((gap_end - gap_start)::DECIMAL(30, 3) * 1000)::BIGINT AS gap_ms
    FROM (
        SELECT lag(time_since_epoch) OVER (ORDER BY time_since_epoch) AS gap_start,
            time_since_epoch AS gap_end
        FROM access_log)
    WHERE gap_end - gap_start > 600
"""


def late_rows_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Report late-arriving rows per day, to decide when a day is safe to roll up and purge."""
    return quality.late_rows_by_day(access_log(spark, folder))


LATE_ROWS_BY_DAY_SQL = """
    SELECT date_day, count(*) AS timed_rows,
        count(*) FILTER (lateness > 60) AS late_over_minute,
        count(*) FILTER (lateness > 86400) AS late_over_day,
        (max(lateness)::DECIMAL(30, 3) * 1000)::BIGINT AS max_lateness_ms,
        max(id) AS last_id
    FROM (
        SELECT *, max(time_since_epoch) OVER (ORDER BY id) - time_since_epoch AS lateness
        FROM access_log WHERE time_since_epoch IS NOT NULL)
    GROUP BY date_day
"""


def audit_stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates and rows with nulls, wrong dates, or negative or overlong values per day."""
    return quality.audit_stored_rows(access_log(spark, folder))


AUDIT_STORED_ROWS_SQL = """
    SELECT date_day, count(*) AS total_rows,
        count(*) FILTER (id NOT IN (SELECT id FROM access_log WHERE COLUMNS(*) IS NOT NULL))
            AS incomplete_rows,
        count(*) FILTER (time_since_epoch IS NOT NULL AND date_day IS DISTINCT FROM
            make_timestamp(floor(time_since_epoch)::BIGINT * 1000000)::DATE) AS wrong_day_rows,
        count(*) FILTER (response_time < 0 OR reply_size < 0) AS negative_rows,
        count(*) FILTER (
            len(client_src_ip_addr) > 15 OR len(server_ip_addr) > 15 OR len(request_status) > 50
            OR len(mime_type) > 50 OR len(http_status_code) > 10 OR len(request_method) > 20
            OR len(hier_status) > 20 OR len(request_url) > 200 OR len(username) > 40
        ) AS overlong_rows,
        count(*) - count(DISTINCT (
            time_since_epoch, date_time, response_time, client_src_ip_addr, request_status,
            http_status_code, reply_size, request_method, request_url, username, hier_status,
            server_ip_addr, mime_type)) AS repeated_rows
    FROM access_log GROUP BY date_day
"""


def reconcile_summary_with_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return days that are unsafe to purge because their stored rollup does not match the log."""
    log_df = access_log(spark, folder)
    rollup_df = stored_rollup(spark, folder)
    return quality.reconcile_summary_with_detail(log_df, rollup_df)


RECONCILE_SUMMARY_WITH_DETAIL_SQL = f"""
    WITH d AS (
        SELECT {", ".join(SUMMARY_KEY)}, count(*) AS n, sum(reply_size) AS bytes
        FROM access_log GROUP BY ALL),
    s AS (
        SELECT {", ".join(SUMMARY_KEY)}, sum(n) AS n, sum(bytes) AS bytes
        FROM stored_rollup GROUP BY ALL)
    SELECT coalesce(d.date_day, s.date_day) AS date_day,
        coalesce(sum(d.n), 0)::BIGINT AS detail_requests,
        coalesce(sum(s.n), 0)::BIGINT AS summary_requests,
        coalesce(sum(d.bytes), 0)::BIGINT AS detail_traffic,
        coalesce(sum(s.bytes), 0)::BIGINT AS summary_traffic,
        count(*) - count(s.n) AS missing_keys, count(*) - count(d.n) AS extra_keys,
        count(d.n + s.n) FILTER (d.n <> s.n OR d.bytes IS DISTINCT FROM s.bytes) AS differing_keys
    FROM d FULL JOIN s ON {" AND ".join(f"d.{c} IS NOT DISTINCT FROM s.{c}" for c in SUMMARY_KEY)}
    GROUP BY 1 HAVING missing_keys + extra_keys + differing_keys > 0
"""
