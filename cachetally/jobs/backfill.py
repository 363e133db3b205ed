"""Backfill requests missing from the log table using the proxies' archived log files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.functions import clock
from cachetally.functions.measures import percent
from cachetally.jobs.ingest import parse_log_files
from cachetally.jobs.log_table import (
    LogWriter,
    is_rotated,
    quarantine,
    get_quarantine_table,
)
from cachetally.operators import parsing
from cachetally.operators.running import with_running_aggregates
from cachetally.operators.slices import repartition_into_slices
from cachetally.schema import FILE_ORIGIN_SCHEMA, LOGGED_COLUMNS
from cachetally.scratch import cached, materialise
from cachetally.sources.warehouse import Table

logger = logging.getLogger(__name__)

# Rejection `reason` for a valid line that can't be compared because its day was already rotated.
ROTATED = "rotated"


def find_missing_requests(archived_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return archived requests missing from the log, comparing all twelve logged columns.

    If the log has k copies of a request, the first k archived copies by file and line count as
    stored. Stored rows have weight -1 and sort first, archived rows have weight +1, and a request
    is missing once the running sum is positive. This avoids a many-to-many join on duplicates.
    """
    timestamp = F.col("time_since_epoch")
    epoch_day = clock.period(clock.DAY)
    archived_count, min_timestamp, max_timestamp, archived_days = archived_df.agg(
        F.count("*"), F.min(timestamp), F.max(timestamp), F.collect_set(epoch_day)
    ).first()
    # `date_day` can be wrong or null, so filter by timestamp. The range is pushed down to the
    # scan, and the day list stops a single outlier from pulling years of data into the shuffle.
    stored_df = materialise(
        log_df.filter(
            timestamp.between(F.lit(min_timestamp), F.lit(max_timestamp))
            & epoch_day.isin(archived_days)
        )
        .groupBy(LOGGED_COLUMNS)
        .agg((-F.count("*")).alias("surplus"))
    )
    running_totals_df = with_running_aggregates(
        archived_df.withColumn("surplus", F.lit(1)).unionByName(
            stored_df, allowMissingColumns=True
        ),
        {"surplus": (F.sum, F.col("surplus"))},
        groups=LOGGED_COLUMNS,
        order=FILE_ORIGIN_SCHEMA.names,
        row_count=2 * archived_count,
    )
    return running_totals_df.filter("surplus > 0").drop("surplus")


def count_missing_by_hour(lines_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Count the requests in stock-layout `lines_df`, and those not in the log, per UTC hour."""
    archived_df = materialise(
        parsing.select_valid_requests(parse_log_files(lines_df)).drop("slice")
    )
    epoch_hour = clock.period(clock.HOUR).alias("hour")
    missing_df = find_missing_requests(archived_df, log_df).select(
        epoch_hour, F.lit(True).alias("lost")
    )
    archived_count = F.count_if(~F.col("lost"))
    missing_count = F.count_if("lost")
    return (
        missing_df.union(archived_df.select(epoch_hour, F.lit(False)))
        .groupBy(
            clock.date_from_epoch_hours(F.col("hour")).alias("date_day"),
            clock.hour_of_day(F.col("hour")).alias("hour_of_day"),
        )
        .agg(
            archived_count.alias("archived_requests"),
            missing_count.alias("lost_requests"),
            percent(missing_count, archived_count).alias("lost_percent"),
        )
    )


def backfill(
    lines_df: DataFrame, log_table: Table, time_zone: str = clock.UTC
) -> DataFrame:
    """Append missing requests from stock-layout `lines_df` to the log and return the new rows.

    Once a day is rotated, missing requests are indistinguishable from summarised ones. Such lines
    are counted in a warning and quarantined as `rotated`, unless they were previously ingested.
    """
    writer = LogWriter(log_table, FILE_ORIGIN_SCHEMA, time_zone)
    parsed_df = parse_log_files(lines_df, time_zone).drop("slice")
    with writer.turn():
        parsed_df = parsed_df.withColumn(
            "reason", F.coalesce("reason", F.when(is_rotated(log_table), ROTATED))
        )
        with cached(parsing.clear_line_unless_rejected(parsed_df)) as parsed_df:
            _quarantine_invalid_lines(parsed_df, writer)
            missing_df = materialise(
                find_missing_requests(
                    parsing.select_valid_requests(parsed_df), log_table.read()
                )
            )
        previous_last_id = writer.last_id or 0
        _, appended_count = writer.append(
            repartition_into_slices(missing_df, writer.origin)
        )
    return log_table.read().filter(
        F.col("id").between(previous_last_id + 1, previous_last_id + appended_count)
    )


def _quarantine_invalid_lines(parsed_df: DataFrame, writer: LogWriter) -> None:
    rejected_df = parsed_df.filter(parsing.is_rejected() & (F.col("reason") != ROTATED))
    if not (rotated_df := parsed_df.filter(F.col("reason") == ROTATED)).isEmpty():
        rotated_df = writer.unseen(rotated_df)
        logger.warning(
            "%s: %d lines of rotated days", writer.log.full_name, rotated_df.count()
        )
        rejected_df = rejected_df.unionByName(rotated_df)
    quarantine(get_quarantine_table(writer.log), rejected_df, writer.origin)
