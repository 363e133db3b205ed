"""The log table: one row per request, partitioned by day, with ids increasing in arrival order."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cachetally.functions.clock import validate_time_zone
from cachetally.operators.slices import assign_sequence_numbers
from cachetally.schema import FEED_ORIGIN_SCHEMA, FILE_ORIGIN_SCHEMA, LOG_SCHEMA
from cachetally.sources.days import Day, day_partition_filter
from cachetally.sources.ranges import (
    prune_to_request_bounds,
    exclude_stored_requests,
    build_bounds_filter,
)
from cachetally.sources.upserts import apply_pending_commit
from cachetally.sources.warehouse import Table

DEFAULT_LOG_TABLE = "access_log"

# Deduplication key columns that a log can use to identify previously stored lines.
LINE_KEY_COLUMNS = [*FEED_ORIGIN_SCHEMA.names, *FILE_ORIGIN_SCHEMA.names, "line_digest"]


def open_log(
    table: Table, time_zone: str | None = None, extra: StructType | None = None
) -> Table:
    """Create the log table or validate its required columns. Additional columns are allowed.

    Columns in `extra` are added if missing. See `require_time_zone` for `time_zone`.
    """
    if table.exists():
        table.find_unlisted_days()
    apply_pending_commit(table.ensure(LOG_SCHEMA, by_day=True, extra=extra))
    if time_zone is not None:
        require_time_zone(table, time_zone)
    return table


def require_time_zone(log: Table, time_zone: str) -> None:
    """Record the time zone on first use and reject any other, as mixed zones give wrong reports."""
    validate_time_zone(time_zone)
    saved_time_zone = log.notes.get("time_zone")
    if saved_time_zone is None:
        log.notes.update(time_zone=time_zone)
    elif saved_time_zone != time_zone:
        raise ValueError(
            f"{log.full_name} counts days in {saved_time_zone}, not {time_zone}"
        )


def last_id(log: Table) -> int | None:
    """Return the log's id high-water mark, or None if it has never contained a row.

    An interrupted load, a restore or a manual INSERT may have added rows, so partitions with new
    files are scanned. The result is saved in the table's notes, so it survives row deletion.
    """
    notes = log.notes.read()
    rows = log.read()
    file_marks = {}
    saved_max_id = notes.get("last_id")
    if log.is_stored_by_day():
        if not (changed_days := log.days_changed_since(notes.get("searched", {}))):
            return saved_max_id
        rows = rows.filter(day_partition_filter(changed_days))
        file_marks = log.file_marks()
    scanned_max_id = (
        (rows if saved_max_id is None else rows.filter(rows.id > saved_max_id))
        .agg(F.max("id"))
        .first()[0]
    )
    max_id = saved_max_id if scanned_max_id is None else scanned_max_id
    log.notes.update(last_id=max_id, searched=file_marks)
    return max_id


def is_rotated(log: Table) -> Column:
    """Return a filter for the days in which a rotation may have deleted rows from `log`."""
    cutoff = log.notes.get("rotated_before")
    return F.col("date_day") < F.lit(cutoff).cast("date") if cutoff else F.lit(False)


def get_purged_lines_table(log: Table) -> Table:
    """Return the table with the id, timestamp and `LINE_KEY_COLUMNS` of rows purged by rotation."""
    return log.companion("purged")


def read_log_with_purged_lines(log: Table) -> DataFrame:
    """Return the union of the log's rows and the retained keys of its purged rows."""
    rows = log.read()
    purged_table = get_purged_lines_table(log)
    return (
        rows.unionByName(purged_table.read(), allowMissingColumns=True)
        if purged_table.exists()
        else rows
    )


def get_quarantine_table(log: Table) -> Table:
    """Return the table of rejected lines for `log`."""
    return log.companion("rejects")


def quarantine(
    table: Table,
    rejected: DataFrame,
    origin_columns: Sequence[str],
    *,
    may_repeat: bool = True,
) -> None:
    """Append rejected lines to a quarantine table. With `may_repeat`, skip those already in it."""
    rejected = rejected.select(*origin_columns, "line", "field_count", "reason")
    with table.lease():
        should_deduplicate = may_repeat and table.exists()
        table.extend(rejected.schema)
        if should_deduplicate:
            existing_rows = table.read().filter(
                build_bounds_filter(rejected, origin_columns)
            )
            rejected = rejected.join(
                existing_rows, [*origin_columns, "line"], "left_anti"
            )
        table.append(rejected, sort_by=origin_columns)


class Census(NamedTuple):
    """Counts of valid lines by slice and by day, and of all other lines by reason."""

    slices: dict[int, int]
    days: dict[Day, int]
    reasons: Counter

    @classmethod
    def of(cls, parsed: DataFrame) -> "Census":
        """Count sliced, parsed lines by slice, day and reason in a single pass."""
        grouping_sets = [("reason", "slice"), ("reason", "date_day")]
        counts_df = parsed.groupingSets(
            grouping_sets, "reason", "slice", "date_day"
        ).count()
        line_counts = cls({}, {}, Counter())
        counts_df = counts_df.selectExpr("reason", "slice", "string(date_day)", "count")
        for reason, slice_id, day, count in counts_df.collect():
            if reason is None and slice_id is None:
                line_counts.days[day] = count
            elif reason is None:
                line_counts.slices[slice_id] = count
            elif slice_id is None:
                line_counts.reasons[reason] += count
        return line_counts


class LogWriter:
    """Append-only writer for a log table. Each append must run inside the `turn` context.

    `origin_schema` defines the columns that identify a request's source line. They determine the
    order of new ids and are stored with each row, so loads can deduplicate against the table.

    Requests are evaluated more than once, so they should be cached.
    """

    def __init__(
        self, log: Table, origin_schema: StructType, time_zone: str | None = None
    ):
        self.log = log
        self.origin = origin_schema.names
        self._lease = log.lease()
        with self._lease:
            self.last_id = last_id(open_log(log, time_zone, extra=origin_schema))

    @contextmanager
    def turn(self) -> Iterator[None]:
        """Block until the log's lease is acquired, then refresh any state changed by other jobs."""
        with self._lease:
            if not self._lease.is_undisturbed:
                self.last_id = last_id(open_log(self.log))
                if (purged_table := get_purged_lines_table(self.log)).exists():
                    purged_table.find_unlisted_days()
            yield

    def append(
        self, requests: DataFrame, line_counts: Census | None = None
    ) -> tuple[DataFrame, int]:
        """Append `requests` with the next consecutive ids; return the numbered rows and their count.

        The input must be partitioned on its origin columns with `repartition_into_slices`. Pass
        `line_counts` to avoid recounting it.
        """
        line_counts = line_counts or Census.of(
            requests.withColumn("reason", F.lit(None).cast("string"))
        )
        previous_id = self.last_id or 0
        rows_with_ids, count = assign_sequence_numbers(
            requests, "id", self.origin, previous_id + 1, line_counts.slices
        )
        if count:
            self.log.append(rows_with_ids, sort_by=["id"], sizes=line_counts.days)
            self.last_id = previous_id + count
            file_marks = self.log.notes.get("searched", {}) | self.log.file_marks(
                line_counts.days
            )
            self.log.notes.update(last_id=self.last_id, searched=file_marks)
        return rows_with_ids, count

    def unseen(
        self, requests: DataFrame, identity: Sequence[str] | None = None
    ) -> DataFrame:
        """Drop previously stored requests, matching on timestamp and `identity` (default: origin)."""
        if self.last_id is None:
            return requests
        return exclude_stored_requests(
            read_log_with_purged_lines(self.log), requests, identity or self.origin
        )

    def with_ids(self, requests: DataFrame) -> DataFrame:
        """Join `requests` to their stored ids, including the ids of rows purged since."""
        join_keys = ["time_since_epoch", *self.origin]
        existing_rows = prune_to_request_bounds(
            read_log_with_purged_lines(self.log), requests, self.origin
        )
        return requests.join(
            existing_rows.groupBy(join_keys).agg(F.min("id").alias("id")), join_keys
        )
