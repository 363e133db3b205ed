"""Replay a data folder's raw lines through streaming ingest alongside reports and maintenance."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachetally.functions.measures import zero_if_null
from cachetally.jobs.compaction import compact
from cachetally.jobs.conversion import copy_log, copy_summary
from cachetally.jobs.log_table import DEFAULT_LOG_TABLE
from cachetally.jobs.rotation import DEFAULT_SUMMARY_TABLE, begin_rotation, rotate
from cachetally.plans import live
from cachetally.plans.shared_sql import VALID_LINES_SQL
from cachetally.schema import SUMMARY_KEY
from cachetally.sources.datasets import access_log, daily_summary, raw_lines
from cachetally.sources.warehouse import create_scratch_warehouse
from cachetally.streaming.batches import MicroBatch
from cachetally.streaming.ingest import start_ingest
from cachetally.streaming.replay import StreamReplay
from cachetally.streaming.system import LiveReports, start_logger_with_reports

# Earliest date retained in the log after rotation.
CUTOFF = date(2024, 4, 4)

_KEY = ", ".join(SUMMARY_KEY)
_UNION_COLUMNS = (
    "report date_day request_url username session_start line_id session_end total_requests "
    "total_traffic request_hit_ratio byte_hit_ratio"
).split()


def stream_lines_to_live_reports(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Update four live reports during ingest, across compaction, rotation and a restart."""
    warehouse = create_scratch_warehouse(spark)
    log = warehouse.table(DEFAULT_LOG_TABLE)
    replay = StreamReplay(raw_lines(spark, folder), "line_id", 3)
    replay.run(start_logger_with_reports, log, [0, 1])
    compact(log)
    rotate(log, warehouse.table(DEFAULT_SUMMARY_TABLE), cutoff)
    replay.run(start_logger_with_reports, log, [2])

    reports = LiveReports.of(log)
    column_renames = {
        "num_requests": "total_requests",
        "traffic_bytes": "total_traffic",
    }
    last_queries = reports.last_queries.read().withColumnRenamed(
        "reply_size", "total_traffic"
    )
    reports_by_name = {
        "stream_hit_ratios_by_day": reports.hit_ratios.read(),
        "stream_busy_domains": reports.busy_domains.read().withColumnsRenamed(
            column_renames
        ),
        "stream_user_sessions": reports.user_sessions.read().drop("date_day"),
        "stream_last_100_queries": last_queries,
    }
    labelled = [
        df.withColumn("report", F.lit(name)) for name, df in reports_by_name.items()
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled
    )
    return combined.select(_UNION_COLUMNS)


STREAM_LINES_TO_LIVE_REPORTS_SQL = f"""
    WITH access_log AS ({VALID_LINES_SQL})
    SELECT {", ".join(_UNION_COLUMNS)} FROM (
        SELECT 'stream_hit_ratios_by_day' AS report, * FROM ({live.STREAM_HIT_RATIOS_BY_DAY_SQL})
        UNION ALL BY NAME
        SELECT 'stream_busy_domains' AS report, date_day, request_url,
            num_requests AS total_requests, traffic_bytes AS total_traffic
        FROM ({live.STREAM_BUSY_DOMAINS_SQL})
        UNION ALL BY NAME
        SELECT 'stream_user_sessions' AS report, * FROM ({live.STREAM_USER_SESSIONS_SQL})
        UNION ALL BY NAME
        SELECT 'stream_last_100_queries' AS report, line_id, date_day, request_url, username,
            reply_size AS total_traffic
        FROM (FROM access_log ORDER BY line_id DESC LIMIT 100))
"""


class _SimulatedCrash(Exception):
    """Stops ingest after a batch is written but before it is committed to the checkpoint."""


def rotate_while_logging(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Rotate during ingest with worst-case timing and return daily totals for both tables."""
    warehouse = create_scratch_warehouse(spark)
    log = copy_log(access_log(spark, folder), warehouse.table(DEFAULT_LOG_TABLE))
    summary = copy_summary(
        daily_summary(spark, folder), warehouse.table(DEFAULT_SUMMARY_TABLE)
    )
    replay = StreamReplay(raw_lines(spark, folder), "line_id", 2)

    with ThreadPoolExecutor(1) as pool:
        rotation_task = inheritable_thread_target(spark)(rotate)
        futures = []

        def submit_rotation_and_crash(_: MicroBatch) -> None:
            futures.append(pool.submit(rotation_task, log, summary, cutoff))
            raise _SimulatedCrash

        try:
            replay.run(
                partial(start_ingest, followers=[submit_rotation_and_crash]), log, [0]
            )
        except StreamingQueryException:
            if not futures:
                raise
            futures[0].result()

    # On restart, ingest first replays the batch whose rows were just purged.
    replay.run(start_ingest, log, [1])
    begin_rotation(log, summary, cutoff)
    rotate(log, summary, cutoff)

    combined = summary.read().unionByName(log.read(), allowMissingColumns=True)
    return combined.groupBy("date_day").agg(
        F.count("n").alias("summary_rows"),
        zero_if_null(F.sum("n")).alias("summary_requests"),
        zero_if_null(F.sum("bytes")).alias("summary_traffic"),
        F.count("id").alias("detail_requests"),
        zero_if_null(F.sum("reply_size")).alias("detail_traffic"),
    )


ROTATE_WHILE_LOGGING_SQL = f"""
    WITH requests AS (
        SELECT *, (date_day < DATE '{CUTOFF}') IS TRUE AS moved, 1 AS n, reply_size AS bytes
        FROM (FROM access_log UNION ALL BY NAME FROM ({VALID_LINES_SQL}))
        UNION ALL BY NAME SELECT *, true AS moved FROM daily_summary)
    SELECT date_day, count(*) FILTER (moved) AS summary_rows,
        sum(if(moved, n, 0))::BIGINT AS summary_requests,
        sum(if(moved, bytes, 0))::BIGINT AS summary_traffic,
        sum(if(moved, 0, n))::BIGINT AS detail_requests,
        sum(if(moved, 0, bytes))::BIGINT AS detail_traffic
    FROM (
        SELECT {_KEY}, moved, sum(n) AS n, coalesce(sum(bytes), 0) AS bytes
        FROM requests GROUP BY ALL)
    GROUP BY date_day
"""
