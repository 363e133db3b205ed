"""Sessionise requests by inactivity gap.

Spark's `session_window` sorts all of a client's requests in one task. This module first
aggregates requests into *spans*, one per client and tumbling window of the gap duration, so the
requests in a span always belong to the same session. Only spans are sorted, and with a 30-minute
gap even the busiest gateway has at most 48 per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cachetally.functions.clock import period

DEFAULT_PAUSE_SECONDS = 1800


def spans(
    requests: DataFrame, key: list[str], gap_seconds: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate requests by `key` and `span` into `span_start`, `span_end` and `agg_exprs`."""
    return requests.groupBy(*key, period(gap_seconds).alias("span")).agg(
        F.min("time_since_epoch").alias("span_start"),
        F.max("time_since_epoch").alias("span_end"),
        *agg_exprs,
    )


def with_session_start(df: DataFrame, key: list[str], gap_seconds: int) -> DataFrame:
    """Add `session_start` to possibly overlapping intervals from `span_start` to `span_end`.

    A gap of exactly `gap_seconds` continues the session.
    """
    time_window = Window.partitionBy(*key).orderBy("span_start", "span_end")
    preceding_window = time_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gap = F.col("span_start") - F.max("span_end").over(preceding_window)
    new_session_start = F.when(gap <= gap_seconds, None).otherwise(F.col("span_start"))
    return df.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(running_window)
    )
