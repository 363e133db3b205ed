"""Publish the standard reports of a data folder as scratch tables."""

from pyspark.sql import DataFrame, SparkSession

from cachetally.jobs.publishing import publish_standard_reports, count_report_rows
from cachetally.plans import standard
from cachetally.reports.standard import (
    BUSY_BYTES_THRESHOLD,
    BUSY_REQUESTS_THRESHOLD,
    standard_reports,
)
from cachetally.sources.datasets import access_log, daily_summary
from cachetally.sources.warehouse import create_scratch_warehouse


def publish_all_reports(
    spark: SparkSession,
    folder: str,
    busy_requests: int = BUSY_REQUESTS_THRESHOLD,
    busy_bytes: int = BUSY_BYTES_THRESHOLD,
) -> DataFrame:
    """Publish all 27 reports from a single log snapshot and return their row counts."""
    log_df = access_log(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    return count_report_rows(
        publish_standard_reports(
            log_df, warehouse, busy_requests=busy_requests, busy_bytes=busy_bytes
        )
    )


PUBLISH_ALL_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count "
    f"FROM ({getattr(standard, f'{name.upper()}_SQL')})"
    for name in standard_reports()
)


def publish_full_history_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all 27 reports over the log and the summary of its purged rows."""
    log_df = access_log(spark, folder)
    summary_df = daily_summary(spark, folder)
    return count_report_rows(
        publish_standard_reports(
            log_df, create_scratch_warehouse(spark), summary=summary_df
        )
    )


# Explode each summary row into `n` request rows, assigning all its bytes to the first.
PUBLISH_FULL_HISTORY_REPORTS_SQL = f"""
    WITH unpurged AS (
        FROM access_log
        UNION ALL BY NAME
        SELECT *, if(nth = 0, bytes, NULL) AS reply_size
        FROM (SELECT *, unnest(range(n)) AS nth FROM daily_summary))
    FROM (WITH access_log AS (FROM unpurged) {PUBLISH_ALL_REPORTS_SQL})
    WHERE report <> 'last_100_queries'
    UNION ALL SELECT 'last_100_queries', least(count(*), 100) FROM access_log
"""
