"""Maintain a daily report table incrementally, without rescanning the full log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.functions.clock import UTC
from cachetally.functions.measures import zero_if_null, count_requests, sum_traffic
from cachetally.functions.status import is_hit
from cachetally.operators.parsing import parse_command_lines, select_valid_requests
from cachetally.operators.rollup import with_weights
from cachetally.schema import FEED_LINES_SCHEMA, FEED_ORIGIN_SCHEMA, conform_to_schema
from cachetally.scratch import cached, materialise
from cachetally.sources.days import collect_distinct_days, day_partition_filter
from cachetally.sources.ranges import exclude_stored_requests
from cachetally.sources.totals import upsert_totals
from cachetally.sources.upserts import (
    Progress,
    get_committed_positions,
    apply_pending_commit,
)
from cachetally.sources.warehouse import Table

# The columns needed to deduplicate and aggregate each processed line.
_LEDGER_COLUMNS = [
    *FEED_ORIGIN_SCHEMA.names,
    "time_since_epoch",
    "date_day",
    "request_status",
    "reply_size",
]


def daily_totals(df: DataFrame) -> DataFrame:
    """Aggregate daily requests and traffic, overall and for hits. All are additive and non-null."""
    return (
        with_weights(df)
        .groupBy("date_day")
        .agg(
            count_requests().alias("total_requests"),
            zero_if_null(count_requests(is_hit())).alias("hit_requests"),
            zero_if_null(sum_traffic()).alias("total_traffic"),
            zero_if_null(sum_traffic(is_hit())).alias("hit_traffic"),
        )
    )


def initialise_daily_totals(log: DataFrame, report: Table) -> Table:
    """Backfill the report from the full log. Subsequent calls have no effect."""
    with report.lease(), cached(daily_totals(log)) as totals:
        upsert_totals(report, totals, ["date_day"], Progress("the first report", 0))
    return report


def refresh_daily_totals(
    lines: DataFrame, report: Table, time_zone: str = UTC
) -> DataFrame:
    """Upsert new lines into the daily totals and return the report with an `action` per day.

    Lines may arrive out of order or be duplicated. New lines are first appended to a ledger,
    tagged with the next refresh number, which is then committed together with their totals.
    Lines from an interrupted refresh are therefore counted by the next one.
    """
    parsed = parse_command_lines(
        conform_to_schema(lines, FEED_LINES_SCHEMA, "the input"), time_zone
    )
    incoming_rows = materialise(
        select_valid_requests(parsed).select(_LEDGER_COLUMNS).distinct()
    )
    with report.lease():
        existing_days = apply_pending_commit(
            report.ensure(daily_totals(incoming_rows).schema, by_day=True)
        ).days()
        progress = Progress(
            "refresh", get_committed_positions(report).get("refresh", 0) + 1
        )
        incoming_rows = incoming_rows.withColumn("refresh", F.lit(progress.position))
        ledger = report.companion("ledger").ensure(incoming_rows.schema, by_day=True)
        ledger.find_unlisted_days()
        ledger.append(
            exclude_stored_requests(
                ledger.read(), incoming_rows, FEED_ORIGIN_SCHEMA.names
            ),
            sort_by=["line_id"],
        )

        totals = materialise(
            daily_totals(ledger.read().filter(F.col("refresh") == progress.position))
        )
        if affected_days := collect_distinct_days(totals):
            upsert_totals(report, totals, ["date_day"], progress)
    change_type = F.when(day_partition_filter(existing_days), "updated").otherwise(
        "inserted"
    )
    action = F.when(day_partition_filter(affected_days), change_type).otherwise("kept")
    return report.read().select(*totals.columns, action.alias("action"))
