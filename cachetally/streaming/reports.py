"""Incrementally update summaries and reports from streams of raw lines or log rows.

Each report on log rows is a `BatchHandler`, which can run on any stream of log rows or downstream
of the ingest job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cachetally.functions import clock
from cachetally.functions.status import is_denied, is_hit
from cachetally.jobs.log_table import quarantine, get_quarantine_table
from cachetally.operators import parsing
from cachetally.operators.rollup import summarise
from cachetally.reports import standard
from cachetally.schema import (
    FEED_LINES_SCHEMA,
    FEED_ORIGIN_SCHEMA,
    LOG_SCHEMA,
    SUMMARY_SCHEMA,
    SUMMARY_KEY,
    conform_to_schema,
)
from cachetally.scratch import cached
from cachetally.sources.totals import upsert_totals
from cachetally.sources.upserts import replace_all, apply_pending_commit
from cachetally.sources.warehouse import Table
from cachetally.streaming.batches import MicroBatch, BatchHandler, start_foreach_batch
from cachetally.streaming.live_tables import create_live_totals_table


def start_daily_rollup(
    lines: DataFrame,
    summary: Table,
    checkpoint: str,
    time_zone: str = clock.UTC,
    **trigger,
) -> StreamingQuery:
    """Maintain one row per key in `summary`. Late lines always count towards their event date."""
    parsed_df = parsing.parse_command_lines(
        conform_to_schema(lines, FEED_LINES_SCHEMA, "the stream"), time_zone
    )
    totals = create_live_totals_table(summary, SUMMARY_SCHEMA, SUMMARY_KEY)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            rejected_df = parsing.rejected_lines(batch_df)
            quarantine(
                get_quarantine_table(summary),
                rejected_df,
                FEED_ORIGIN_SCHEMA.names,
                may_repeat=batch.may_repeat,
            )
            totals.add(batch, summarise(parsing.select_valid_requests(batch_df)))

    return start_foreach_batch(
        parsing.clear_line_unless_rejected(parsed_df),
        process_batch,
        checkpoint,
        trigger,
    )


def start_proxy_load(
    lines: DataFrame,
    report: Table,
    checkpoint: str,
    length: str = "15 minutes",
    slide: str = "5 minutes",
    **trigger,
) -> StreamingQuery:
    """Maintain each proxy's load per sliding window in `report`, partitioned by UTC start date."""

    def aggregate_load(lines_df: DataFrame) -> DataFrame:
        return (
            parsing.select_valid_requests(parsing.parse_command_lines(lines_df))
            .groupBy(
                "proxy",
                F.window(F.timestamp_millis(clock.epoch_millis()), length, slide),
            )
            .agg(
                F.count("*").alias("total_requests"),
                F.count_if(is_hit()).alias("hit_requests"),
                F.count_if(is_denied()).alias("denied_requests"),
                F.sum("reply_size").alias("total_traffic"),
            )
            .withColumn("window", F.unix_seconds("window.start"))
            .withColumn(
                "date_day",
                clock.date_from_epoch_days(F.floor(F.col("window") / clock.DAY)),
            )
            .withColumnRenamed("window", "window_start")
        )

    lines = conform_to_schema(lines, FEED_LINES_SCHEMA, "the stream")
    totals = create_live_totals_table(
        report, aggregate_load(lines).schema, ["proxy", "window_start", "date_day"]
    )
    return start_foreach_batch(
        lines,
        lambda batch: totals.add(batch, aggregate_load(batch.rows)),
        checkpoint,
        trigger,
    )


def make_hit_ratios_handler(report: Table) -> BatchHandler:
    """Return a handler that maintains daily request counts and hit ratios in `report`.

    Both are computed from running totals by day and status.
    """
    totals = report.companion("totals").ensure(
        _totals_schema(standard.DAY_GRAIN), by_day=True
    )

    def compute_hit_ratios() -> DataFrame:
        return standard.totals_and_hit_ratios_by_day(totals.read()).drop(
            "total_traffic"
        )

    def process_batch(batch: MicroBatch) -> None:
        with report.lease(), cached(
            summarise(batch.rows, standard.DAY_GRAIN)
        ) as batch_totals_df:
            upsert_totals(
                totals, batch_totals_df, standard.DAY_GRAIN, batch.progress_in(totals)
            )
            report.overwrite(compute_hit_ratios())

    report.ensure(compute_hit_ratios().schema)
    return process_batch


def start_hit_ratios(
    log: DataFrame, report: Table, checkpoint: str, **trigger
) -> StreamingQuery:
    """Run the handler from `make_hit_ratios_handler` on a stream of log rows."""
    # Spark doesn't prune columns across the foreachBatch boundary.
    projected_df = log.select(*standard.DAY_GRAIN, "reply_size")
    return start_foreach_batch(
        projected_df, make_hit_ratios_handler(report), checkpoint, trigger
    )


def make_busy_domains_handler(
    report: Table,
    busy_requests: int = standard.BUSY_REQUESTS_THRESHOLD,
    busy_bytes: int = standard.BUSY_BYTES_THRESHOLD,
) -> BatchHandler:
    """Return a handler that updates `report` with the domains exceeding either daily threshold.

    Totals are kept for all domains, so they include requests made before a threshold was crossed.
    """
    busy_domains_sql = f"""
        SELECT * FROM (
            SELECT request_url, n AS num_requests, coalesce(bytes, 0) AS traffic_bytes,
                n > {busy_requests:d} AS over_requests,
                coalesce(bytes, 0) > {busy_bytes:d} AS over_traffic, date_day
            FROM totals)
        WHERE over_requests OR over_traffic"""
    totals = create_live_totals_table(
        report,
        _totals_schema(standard.DOMAIN_GRAIN),
        standard.DOMAIN_GRAIN,
        busy_domains_sql,
    )
    return lambda batch: totals.add(batch, summarise(batch.rows, standard.DOMAIN_GRAIN))


def start_busy_domains(
    log: DataFrame,
    report: Table,
    checkpoint: str,
    busy_requests: int = standard.BUSY_REQUESTS_THRESHOLD,
    busy_bytes: int = standard.BUSY_BYTES_THRESHOLD,
    **trigger,
) -> StreamingQuery:
    """Run the handler from `make_busy_domains_handler` on a stream of log rows."""
    projected_df = log.select(*standard.DOMAIN_GRAIN, "reply_size")
    handler = make_busy_domains_handler(report, busy_requests, busy_bytes)
    return start_foreach_batch(projected_df, handler, checkpoint, trigger)


def make_last_queries_handler(
    view: Table,
    schema: StructType = LOG_SCHEMA,
    limit: int = standard.DEFAULT_ROW_LIMIT,
) -> BatchHandler:
    """Return a handler that keeps the highest-id rows in `view`, regardless of batch order."""

    def get_latest_rows(df: DataFrame) -> DataFrame:
        return df.select(schema.names).orderBy(F.desc("id")).limit(limit)

    def process_batch(batch: MicroBatch) -> None:
        with view.lease():
            existing_df = apply_pending_commit(view).read().select(schema.names)
            replace_all(
                view,
                get_latest_rows(
                    existing_df.unionByName(get_latest_rows(batch.rows)).distinct()
                ),
            )

    view.ensure(schema)
    return process_batch


def start_last_queries(
    log: DataFrame,
    view: Table,
    checkpoint: str,
    limit: int = standard.DEFAULT_ROW_LIMIT,
    **trigger,
) -> StreamingQuery:
    """Run the handler from `make_last_queries_handler` on a stream of log rows."""
    handler = make_last_queries_handler(view, limit=limit)
    return start_foreach_batch(
        conform_to_schema(log, LOG_SCHEMA, "the stream"), handler, checkpoint, trigger
    )


def _totals_schema(grain: tuple[str, ...]) -> StructType:
    return StructType([SUMMARY_SCHEMA[name] for name in (*grain, "n", "bytes")])
