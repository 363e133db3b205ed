"""Ingest a data folder's raw log lines into scratch tables and return the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachetally.functions.clock import UTC
from cachetally.jobs import fleet
from cachetally.jobs.backfill import backfill, count_missing_by_hour
from cachetally.jobs.conversion import copy_log
from cachetally.jobs.ingest import import_stock_lines, ingest_lines
from cachetally.jobs.log_table import (
    DEFAULT_LOG_TABLE,
    quarantine,
    get_quarantine_table,
)
from cachetally.jobs.publishing import ingest_and_report
from cachetally.jobs.recovery import recover_rejected
from cachetally.operators import parsing
from cachetally.plans.shared_sql import (
    DATA_LINES_SQL,
    FIELD_SQL,
    VALID_LINES_SQL,
    VALID_STOCK_LINES_SQL,
)
from cachetally.schema import (
    FEED_ORIGIN_SCHEMA,
    FILE_ORIGIN_SCHEMA,
    LOG_SCHEMA,
    LOGGED_COLUMNS,
    REQUEST_COLUMNS,
)
from cachetally.sources.datasets import (
    access_log,
    archive_lines,
    proxy_settings,
    raw_lines,
)
from cachetally.sources.warehouse import create_scratch_warehouse

_REQUEST_COLUMNS_SQL = ", ".join(REQUEST_COLUMNS)


def parse_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw lines into requests without writing them, as a dry run for a new log format."""
    requests = parsing.select_valid_requests(
        parsing.parse_command_lines(raw_lines(spark, folder))
    )
    return requests.select(*FEED_ORIGIN_SCHEMA.names, *REQUEST_COLUMNS)


PARSE_RAW_LINES_SQL = (
    f"SELECT line_id, proxy, {_REQUEST_COLUMNS_SQL} FROM ({VALID_LINES_SQL})"
)


def ingest_raw_lines(
    spark: SparkSession,
    folder: str,
    time_zone: str = UTC,
    table: str = DEFAULT_LOG_TABLE,
) -> DataFrame:
    """Validate raw lines, extract URL domains, add dates and IDs, and write to a log table."""
    log_table = create_scratch_warehouse(spark).table(table)
    ingest_lines(raw_lines(spark, folder), log_table, time_zone)
    return log_table.read().select(LOG_SCHEMA.names)


INGEST_RAW_LINES_SQL = f"SELECT row_number() OVER (ORDER BY line_id) AS id, {_REQUEST_COLUMNS_SQL} FROM ({VALID_LINES_SQL})"


def append_new_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Append raw lines to a copy of the log and count existing and new rows per day."""
    log_table = copy_log(
        access_log(spark, folder),
        create_scratch_warehouse(spark).table(DEFAULT_LOG_TABLE),
    )
    ingest_lines(raw_lines(spark, folder), log_table)
    return (
        log_table.read()
        .groupBy("date_day")
        .agg(
            F.count_if(F.col("line_id").isNull()).alias("old_rows"),
            F.count("line_id").alias("new_rows"),
            F.sum("reply_size").alias("total_traffic"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


APPEND_NEW_LINES_SQL = f"""
    SELECT date_day, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
        sum(reply_size)::BIGINT AS total_traffic, min(id) AS min_id, max(id) AS max_id
    FROM (
        SELECT id, date_day, reply_size, false AS is_new FROM access_log
        UNION ALL
        SELECT id + (SELECT coalesce(max(id), 0) FROM access_log), date_day, reply_size, true
        FROM ({INGEST_RAW_LINES_SQL}))
    GROUP BY date_day
"""


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid data lines with their rejection reasons."""
    quarantine_table = get_quarantine_table(
        create_scratch_warehouse(spark).table(DEFAULT_LOG_TABLE)
    )
    parsed = parsing.parse_command_lines(raw_lines(spark, folder))
    quarantine(
        quarantine_table, parsing.rejected_lines(parsed), FEED_ORIGIN_SCHEMA.names
    )
    return quarantine_table.read()


REJECTED_LINES_SQL = f"""
    SELECT line_id, proxy, line, field_count, if(field_count = 12, 'number', 'arity') AS reason
    FROM ({DATA_LINES_SQL}) WHERE NOT valid
"""


def recover_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw lines, repair rejected lines where possible, and return the recovered rows."""
    log_table = create_scratch_warehouse(spark).table(DEFAULT_LOG_TABLE)
    ingest_result = ingest_lines(raw_lines(spark, folder), log_table)
    recover_rejected(log_table)
    return (
        log_table.read()
        .filter(F.col("id") > ingest_result.stored)
        .select(*FEED_ORIGIN_SCHEMA.names, *REQUEST_COLUMNS)
    )


RECOVER_REJECTED_LINES_SQL = f"""
    WITH repaired AS (
        SELECT line_id, proxy, 'L' || array_to_string(
            CASE WHEN len(f) = 10 THEN
                    f[1:3] || [regexp_replace(f[4], '/', ' ')] || f[5:8]
                    || [regexp_replace(f[9], '/', ' '), f[10]]
                WHEN len(f) = 13 AND f[12] LIKE '_%;' AND regexp_full_match(f[13], '[^=]+=.+') THEN
                    f[1:11] || [f[12] || f[13]]
            END, ' ') AS line
        FROM (
            SELECT *, regexp_extract_all(substr(line, 2), {FIELD_SQL}) AS f
            FROM ({REJECTED_LINES_SQL})))
    FROM (WITH raw_lines AS (FROM repaired) {PARSE_RAW_LINES_SQL})
"""


def ingest_by_proxy_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a fleet's lines using each proxy's table, time zone and auth challenge filter."""
    warehouse = create_scratch_warehouse(spark)
    settings = proxy_settings(spark, folder)
    fleet.ingest_fleet(raw_lines(spark, folder), settings, warehouse)
    return fleet.compute_fleet_totals(warehouse, settings)


INGEST_BY_PROXY_SETTINGS_SQL = f"""
    SELECT if(table_name NOT IN ('', '0'), table_name, 'access_log') AS table_name, proxy,
        timezone(coalesce(zones.name, 'UTC'), to_timestamp(floor(time_since_epoch)))::DATE
            AS date_day,
        count(*) AS total_requests, sum(reply_size)::BIGINT AS total_traffic
    FROM ({VALID_LINES_SQL})
    LEFT JOIN proxy_settings USING (proxy)
    LEFT JOIN pg_timezone_names() zones ON zones.name = time_zone
    WHERE (skip_auth_challenges AND request_status = 'TCP_DENIED' AND http_status_code = '407')
        IS NOT TRUE
    GROUP BY 1, 2, 3
"""


def import_stock_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Import archived proxy log files in the stock format into a log table."""
    log_table = create_scratch_warehouse(spark).table(DEFAULT_LOG_TABLE)
    import_stock_lines(archive_lines(spark, folder), log_table)
    return log_table.read().select(*FILE_ORIGIN_SCHEMA.names, *REQUEST_COLUMNS)


IMPORT_STOCK_LOG_FILES_SQL = (
    f"SELECT file_name, line_no, {_REQUEST_COLUMNS_SQL} FROM ({VALID_STOCK_LINES_SQL})"
)


def backfill_lost_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a copy of the log with missing requests from the archived proxy log files."""
    log_table = copy_log(
        access_log(spark, folder),
        create_scratch_warehouse(spark).table(DEFAULT_LOG_TABLE),
    )
    return backfill(archive_lines(spark, folder), log_table).select(
        *FILE_ORIGIN_SCHEMA.names,
        "time_since_epoch",
        "date_day",
        "client_src_ip_addr",
        "request_status",
        "reply_size",
        "request_url",
        "username",
    )


BACKFILL_LOST_ROWS_SQL = f"""
    SELECT file_name, line_no, time_since_epoch, date_day, client_src_ip_addr, request_status,
        reply_size, request_url, username
    FROM ({VALID_STOCK_LINES_SQL}) archived
    QUALIFY row_number() OVER (PARTITION BY {", ".join(LOGGED_COLUMNS)} ORDER BY file_name, line_no)
        > (SELECT count(*) FROM access_log WHERE
            {" AND ".join(f"{c} IS NOT DISTINCT FROM archived.{c}" for c in LOGGED_COLUMNS)})
"""


def lost_requests_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count archived requests missing from the log per hour, to check if a backfill is needed."""
    return count_missing_by_hour(
        archive_lines(spark, folder), access_log(spark, folder)
    )


LOST_REQUESTS_BY_HOUR_SQL = f"""
    SELECT date_day, date_time[:2]::INTEGER AS hour_of_day, count(*) AS archived_requests,
        count(lost) AS lost_requests, count(lost) / count(*) * 100 AS lost_percent
    FROM ({IMPORT_STOCK_LOG_FILES_SQL})
    LEFT JOIN (SELECT file_name, line_no, true AS lost FROM ({BACKFILL_LOST_ROWS_SQL}))
        USING (file_name, line_no)
    GROUP BY ALL
"""


def lines_to_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw lines, then publish daily request counts, traffic, hit ratios and savings."""
    warehouse = create_scratch_warehouse(spark)
    log_table = warehouse.table(DEFAULT_LOG_TABLE)
    report_table = warehouse.table("daily_report")
    return ingest_and_report(raw_lines(spark, folder), log_table, report_table).read()


LINES_TO_DAILY_REPORT_SQL = f"""
    SELECT date_day, count(*) AS total_requests,
        count(*) FILTER (hit) AS hit_requests,
        count(*) FILTER (ends_with(request_status, 'MISS')) AS miss_requests,
        sum(reply_size)::BIGINT AS total_traffic,
        hit_requests / total_requests * 100 AS request_hit_ratio,
        coalesce(sum(reply_size) FILTER (hit) / nullif(total_traffic, 0) * 100, 0)
            AS byte_hit_ratio,
        (sum(reply_size) FILTER (hit OR request_status = 'TCP_DENIED'))::BIGINT
            AS saved_traffic_bytes,
        saved_traffic_bytes / nullif(total_traffic, 0) * 100 AS saved_bytes_percent
    FROM (SELECT *, ends_with(request_status, 'HIT') AS hit FROM ({VALID_LINES_SQL}))
    GROUP BY date_day
"""
