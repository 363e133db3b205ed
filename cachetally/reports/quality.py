"""Data quality reports: ingestion counts, logging gaps, late-arriving rows and invalid data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.functions import clock
from cachetally.functions.measures import zero_if_null, count_requests
from cachetally.operators import parsing
from cachetally.operators.rollup import sum_by, with_weights
from cachetally.operators.running import with_running_aggregates
from cachetally.schema import (
    LOG_SCHEMA,
    REQUEST_COLUMNS,
    SUMMARY_SCHEMA,
    SUMMARY_KEY,
    require_columns,
)
from cachetally.scratch import materialise

# Maximum lengths, in characters, of the text columns in a relational copy of the log.
DECLARED_COLUMN_WIDTHS = {
    "client_src_ip_addr": 15,
    "request_status": 50,
    "http_status_code": 10,
    "request_method": 20,
    "request_url": 200,
    "username": 40,
    "hier_status": 20,
    "server_ip_addr": 15,
    "mime_type": 50,
}


def line_counts_by_command(lines: DataFrame) -> DataFrame:
    """Count total, stored, rejected and skipped lines per proxy and command."""
    return (
        parsing.parse_command_lines(lines)
        .groupBy("proxy", parsing.command().alias("command"))
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if(parsing.is_valid()).alias("stored_lines"),
            F.count_if(parsing.is_rejected()).alias("rejected_lines"),
            F.count_if(parsing.is_skipped()).alias("skipped_lines"),
        )
    )


def logging_gaps(log: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between consecutive stored requests.

    Timestamps are grouped into buckets of `threshold_seconds`. No such gap fits inside a bucket,
    so only each bucket's first and last timestamps are sorted, rather than the full log.
    """
    buckets = materialise(
        log.filter("time_since_epoch IS NOT NULL")
        .groupBy(clock.period(threshold_seconds).alias("period"))
        .agg(
            F.min("time_since_epoch").alias("gap_end"),
            F.max("time_since_epoch").alias("latest"),
        )
    )
    candidate_gaps = with_running_aggregates(
        buckets,
        {"gap_start": (F.max, F.col("latest"))},
        order=["period"],
        exclusive=True,
        slice_by=F.shiftright("period", 16),
    )
    gap_seconds = F.col("gap_end") - F.col("gap_start")
    return candidate_gaps.filter(gap_seconds > threshold_seconds).select(
        "gap_start", "gap_end", (gap_seconds * 1000).cast("long").alias("gap_ms")
    )


def late_rows_by_day(log: DataFrame) -> DataFrame:
    """Report late-arriving rows per stored day, relative to the latest event time seen so far."""
    timestamped = log.filter("time_since_epoch IS NOT NULL").select(
        "id", "date_day", clock.epoch_millis().alias("ms")
    )
    running_max = {"latest_ms": (F.max, F.col("ms"))}
    lateness = F.col("latest_ms") - F.col("ms")
    return (
        with_running_aggregates(
            timestamped, running_max, order=["id"], row_count=log.count()
        )
        .groupBy("date_day")
        .agg(
            F.count("*").alias("timed_rows"),
            F.count_if(lateness > clock.MINUTE * 1000).alias("late_over_minute"),
            F.count_if(lateness > clock.DAY * 1000).alias("late_over_day"),
            F.max(lateness).alias("max_lateness_ms"),
            F.max("id").alias("last_id"),
        )
    )


def audit_stored_rows(log: DataFrame) -> DataFrame:
    """Count the rows that fail each data quality check, per stored day.

    The checks cover nulls, mismatched dates, negative values, overlong strings and duplicates.
    Identical requests are grouped first, which counts duplicates and checks each only once.
    """
    require_columns(log, LOG_SCHEMA.names, "the log")
    length_checks = [
        f"length({name}) > {width}" for name, width in DECLARED_COLUMN_WIDTHS.items()
    ]
    checks = {
        "incomplete_rows": F.expr(
            " OR ".join(f"{name} IS NULL" for name in REQUEST_COLUMNS)
        ),
        "wrong_day_rows": F.col("time_since_epoch").isNotNull()
        & ~F.col("date_day").eqNullSafe(clock.utc_date()),
        "negative_rows": F.expr("response_time < 0 OR reply_size < 0"),
        "overlong_rows": F.expr(" OR ".join(length_checks)),
    }
    return (
        log.groupBy(REQUEST_COLUMNS)
        .agg(F.count("*").alias("n"))
        .groupBy("date_day")
        .agg(
            count_requests().alias("total_rows"),
            *[
                zero_if_null(count_requests(check)).alias(name)
                for name, check in checks.items()
            ],
            F.expr("sum(n - 1) AS repeated_rows"),
        )
    )


def reconcile_summary_with_detail(log: DataFrame, rollup: DataFrame) -> DataFrame:
    """Return the days on which a stored roll-up differs from the log, with mismatched key counts.

    A key is missing if it is only in the log, and extra if it is only in the roll-up. A null size
    is distinct from 0. Both sides are unioned and aggregated in one shuffle, avoiding a join.
    """
    summary = rollup.selectExpr(*SUMMARY_KEY, "n AS stated_n", "bytes AS stated_bytes")
    combined = (
        with_weights(log)
        .select(SUMMARY_SCHEMA.names)
        .unionByName(summary, allowMissingColumns=True)
    )
    totals = {
        "detail_requests": "n",
        "summary_requests": "stated_n",
        "detail_traffic": "bytes",
        "summary_traffic": "stated_bytes",
    }
    is_mismatch = "n != stated_n OR NOT bytes <=> stated_bytes"
    return (
        sum_by(combined, SUMMARY_KEY)
        .groupBy("date_day")
        .agg(
            *[
                zero_if_null(F.sum(column)).alias(name)
                for name, column in totals.items()
            ],
            F.expr("count_if(stated_n IS NULL) AS missing_keys"),
            F.expr("count_if(n IS NULL) AS extra_keys"),
            F.expr(
                f"count_if(n + stated_n IS NOT NULL AND ({is_mismatch})) AS differing_keys"
            ),
        )
        .filter("missing_keys + extra_keys + differing_keys > 0")
    )
