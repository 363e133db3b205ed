"""Ingest lines into a log table. Invalid lines are quarantined and never fail the load."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from cachetally.functions.clock import UTC
from cachetally.jobs.log_table import (
    Census,
    LogWriter,
    quarantine,
    get_quarantine_table,
)
from cachetally.operators import parsing
from cachetally.operators.slices import repartition_into_slices
from cachetally.schema import (
    FEED_LINES_SCHEMA,
    FEED_ORIGIN_SCHEMA,
    FILE_LINES_SCHEMA,
    FILE_ORIGIN_SCHEMA,
    conform_to_schema,
)
from cachetally.scratch import cached
from cachetally.sources.warehouse import Table

logger = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Line counts by outcome for one load. The four counts sum to the input line count."""

    stored: int
    already_stored: int
    rejected: int
    skipped: int


def ingest_lines(
    lines: DataFrame, log: Table, time_zone: str = UTC, *, skip_challenges: bool = False
) -> LoadReport:
    """Parse `(line_id, proxy, line)` rows in the command format and append the valid ones.

    Ids continue from the log's last id, in `line_id` order. Late-arriving lines are written to
    the partition for their event date.
    """
    writer = LogWriter(log, FEED_ORIGIN_SCHEMA, time_zone)
    repartitioned = repartition_into_slices(
        conform_to_schema(lines, FEED_LINES_SCHEMA, "the input"), writer.origin
    )
    parsed = parsing.parse_command_lines(repartitioned, time_zone)
    return write_parsed_lines(
        parsing.mark_auth_challenges_skipped(parsed, skip_challenges), writer
    )


def import_stock_lines(
    lines: DataFrame, log: Table, time_zone: str = UTC
) -> LoadReport:
    """Parse `(file_name, line_no, line)` rows in the stock format and append the valid ones.

    Files delivered more than once are deduplicated, both within and across loads.
    """
    writer = LogWriter(log, FILE_ORIGIN_SCHEMA, time_zone)
    return write_parsed_lines(parse_log_files(lines, time_zone), writer)


def parse_log_files(lines: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Deduplicate stock-format file lines, repartition them into slices and parse them."""
    lines = conform_to_schema(lines, FILE_LINES_SCHEMA, "the input")
    return parsing.parse_stock_lines(
        repartition_into_slices(lines, FILE_ORIGIN_SCHEMA.names, distinct=True),
        time_zone,
    )


def write_parsed_lines(
    parsed: DataFrame,
    writer: LogWriter,
    *,
    may_repeat: bool = True,
    then: Callable[[DataFrame], object] | None = None,
) -> LoadReport:
    """Write sliced, parsed lines to the log and quarantine the rejected ones.

    With `may_repeat`, lines already stored by an earlier attempt are looked up and skipped.
    The `then` callback receives the log rows for all valid lines, including those stored earlier.
    """
    with cached(parsing.clear_line_unless_rejected(parsed)) as lines:
        line_counts = Census.of(lines)
        skipped_count = line_counts.reasons[parsing.NOT_DATA]
        if rejected_count := line_counts.reasons.total() - skipped_count:
            rejected = parsing.rejected_lines(lines)
            quarantine(
                get_quarantine_table(writer.log),
                rejected,
                writer.origin,
                may_repeat=may_repeat,
            )
        requests = parsing.select_valid_requests(lines)
        with writer.turn():
            new_requests = writer.unseen(requests) if may_repeat else requests
            appended_rows, stored_count = writer.append(
                new_requests, line_counts if new_requests is requests else None
            )
            if then:
                then(
                    appended_rows
                    if new_requests is requests
                    else writer.with_ids(requests)
                )
    report = LoadReport(
        stored_count,
        sum(line_counts.days.values()) - stored_count,
        rejected_count,
        skipped_count,
    )
    logger.info("%s: %s", writer.log.full_name, report)
    return report
