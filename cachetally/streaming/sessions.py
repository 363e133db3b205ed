"""Sessionise the requests of signed-in users from a stream of log rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cachetally.functions.clock import utc_date
from cachetally.functions.measures import zero_if_null
from cachetally.functions.status import is_signed_in
from cachetally.operators.sessions import DEFAULT_PAUSE_SECONDS, spans
from cachetally.sources.warehouse import Table
from cachetally.streaming.batches import MicroBatch, BatchHandler, start_foreach_batch
from cachetally.streaming.live_tables import LiveTable

_PARTIAL_SESSION_SCHEMA = (
    "username string, session_start decimal(15,3), session_end decimal(15,3), "
    "total_requests bigint, total_traffic bigint, date_day date"
)


def make_user_sessions_handler(
    sessions: Table, pause_seconds: int = DEFAULT_PAUSE_SECONDS
) -> BatchHandler:
    """Return a handler that maintains one row per session in `sessions`, with its UTC end date.

    Each batch appends partial sessions, and the view merges those at most `pause_seconds` apart,
    so a late row can extend a session or merge two. Spark's built-in session windows would
    require a watermark and drop such rows.
    """
    live_table = LiveTable(
        sessions,
        StructType.fromDDL(_PARTIAL_SESSION_SCHEMA),
        merge=_merge_sessions_sql("username, date_day", pause_seconds),
        show=_merge_sessions_sql("username", pause_seconds),
    )

    def process_batch(batch: MicroBatch) -> None:
        requests_df = batch.rows.filter(
            is_signed_in() & F.col("time_since_epoch").isNotNull()
        )
        partial_sessions_df = spans(
            requests_df.withColumn("date_day", utc_date()),
            ["username", "date_day"],
            pause_seconds,
            F.count("*").alias("total_requests"),
            zero_if_null(F.sum("reply_size")).alias("total_traffic"),
        )
        column_renames = {"span_start": "session_start", "span_end": "session_end"}
        live_table.add(
            batch, partial_sessions_df.drop("span").withColumnsRenamed(column_renames)
        )

    return process_batch


def start_user_sessions(
    log: DataFrame,
    sessions: Table,
    checkpoint: str,
    pause_seconds: int = DEFAULT_PAUSE_SECONDS,
    **trigger,
) -> StreamingQuery:
    """Run the handler from `make_user_sessions_handler` on a stream of log rows."""
    projected_df = log.select("username", "time_since_epoch", "reply_size")
    return start_foreach_batch(
        projected_df,
        make_user_sessions_handler(sessions, pause_seconds),
        checkpoint,
        trigger,
    )


def _merge_sessions_sql(key: str, pause_seconds: int) -> str:
    """Build SQL to merge sessions per `key` that overlap or are at most `pause_seconds` apart."""
    window_spec = f"PARTITION BY {key} ORDER BY session_start, session_end"
    window_prefix = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING"
    return f"""
        WITH paused AS (
            SELECT *, session_start - max(session_end) OVER ({window_prefix} AND 1 PRECEDING) AS pause
            FROM {{rows}}),
        opened AS (
            SELECT *, max(IF(pause <= {pause_seconds:d}, NULL, session_start))
                OVER ({window_prefix} AND CURRENT ROW) AS opening
            FROM paused)
        SELECT username, opening AS session_start, max(session_end) AS session_end,
            sum(total_requests) AS total_requests, sum(total_traffic) AS total_traffic,
            max(date_day) AS date_day
        FROM opened GROUP BY {key}, opening"""
