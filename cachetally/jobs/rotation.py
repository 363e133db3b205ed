"""Bound the size of the log by rolling up expired partitions and then purging their rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.jobs.log_table import (
    LINE_KEY_COLUMNS,
    last_id,
    open_log,
    get_purged_lines_table,
)
from cachetally.operators.rollup import summarise, with_weights
from cachetally.schema import SUMMARY_SCHEMA, SUMMARY_KEY
from cachetally.scratch import cached
from cachetally.sources.days import collect_distinct_days
from cachetally.sources.totals import upsert_totals
from cachetally.sources.upserts import (
    Progress,
    get_committed_positions,
    remove_source_progress,
    replace_days,
    apply_pending_commit,
)
from cachetally.sources.warehouse import Table

DEFAULT_SUMMARY_TABLE = "daily_summary"


def write_rollup(df: DataFrame, table: Table) -> Table:
    """Aggregate log or summary rows and overwrite the matching day partitions of `table`.

    Rejects tables populated by `rotate`, where a few late rows would overwrite a purged day.
    """
    with table.lease(), cached(summarise(df)) as totals_df:
        if table.exists() and table.notes.get("holds_purged_rows"):
            raise ValueError(
                f"{table.full_name} is the only record of purged rows; name another table"
            )
        apply_pending_commit(table.ensure(SUMMARY_SCHEMA, by_day=True)).overwrite_days(
            totals_df
        )
    return table


def rotate(log: Table, summary: Table, cutoff: date) -> None:
    """Merge log rows dated before `cutoff` into the summary, then delete them from the log.

    Safe to run alongside a live logger, since table leases serialise the writes. Rows with a null
    date are retained because their age is unknown. Late-arriving rows for a rotated day are merged
    into that day by the next rotation. An interrupted rotation is completed first. The summary
    ends up with one row per key, even if it previously contained duplicate keys.
    """
    with _turn(log, summary):
        _summarise(log, summary, cutoff)
        _purge(log, summary, cutoff)


def begin_rotation(log: Table, summary: Table, cutoff: date) -> None:
    """Run the rollup phase of `rotate` without deleting rows. The next rotation purges them."""
    with _turn(log, summary):
        _summarise(log, summary, cutoff)


def read_log_and_summary(log: Table, summary: Table) -> tuple[DataFrame, DataFrame]:
    """Read the log and the summary, which together count every request exactly once.

    Raises if a rotation or compaction is incomplete, since reports would then miscount.
    """
    for table in (log, summary):
        if table.notes.get("rotating") or table.notes.get("staged"):
            raise RuntimeError(
                f"a job is changing {table.full_name}; if it stopped, run it again"
            )
    log_df = log.read()
    return log_df, summary.read() if summary.exists() else summarise(log_df).limit(0)


@contextmanager
def _turn(log: Table, summary: Table) -> Iterator[None]:
    """Acquire leases on both tables and complete any interrupted rotation."""
    log.require_stored_by_day()
    log.require_own_files()
    if log.full_name == summary.full_name:
        raise ValueError("a log can't be its own summary")
    with log.lease(), summary.lease():
        open_log(log)
        summary.ensure(SUMMARY_SCHEMA, by_day=True).require_stored_by_day()
        summary.find_unlisted_days()
        apply_pending_commit(summary)
        if pending_cutoff := log.notes.get("rotating"):
            _summarise(log, summary, date.fromisoformat(pending_cutoff))
            _purge(log, summary, date.fromisoformat(pending_cutoff))
        yield


def _format_source_label(log: Table, cutoff: date) -> str:
    return f"{log.name} before {cutoff}"


def _summarise(log: Table, summary: Table, cutoff: date) -> None:
    """Upsert expired rows into the summary, committing an id high-water mark with the totals.

    A retry after a failure before or during the purge only adds rows that have arrived since.
    """
    is_expired = F.col("date_day") < cutoff
    unmerged_days = summary.days_changed_since(summary.notes.get("merged", {}))
    if not unmerged_days and not log.days(is_expired):
        return
    progress = Progress(_format_source_label(log, cutoff), last_id(log) or 0)
    rotated_before = max(cutoff.isoformat(), log.notes.get("rotated_before", ""))
    summary.notes.update(holds_purged_rows=True)
    log.notes.update(rotating=cutoff.isoformat(), rotated_before=rotated_before)

    expired_df = log.read().filter(is_expired & (F.col("id") <= progress.position))
    if (
        high_water_mark := get_committed_positions(summary).get(progress.source)
    ) is not None:
        expired_df = expired_df.filter(F.col("id") > high_water_mark)
    requests_df = with_weights(expired_df).select(SUMMARY_SCHEMA.names)
    upsert_totals(summary, requests_df, SUMMARY_KEY, progress, also_merge=unmerged_days)
    summary.notes.update(merged=summary.file_marks())


def _purge(log: Table, summary: Table, cutoff: date) -> None:
    """Delete summarised rows from the log, preserving any added by a writer without a lease."""
    if (
        high_water_mark := get_committed_positions(summary).get(
            _format_source_label(log, cutoff)
        )
    ) is not None:
        is_expired = F.col("date_day") < cutoff
        expired_days = log.days(is_expired)
        expired_df = log.read().filter(is_expired)
        _record_purged_lines(log, expired_df)
        retained_df = expired_df.filter(
            (F.col("id") > high_water_mark) | F.col("id").isNull()
        )
        if retained_days := collect_distinct_days(retained_df):
            replace_days(log, retained_df, sort_by=["id"])
        log.drop_days(set(expired_days) - set(retained_days))
        remove_source_progress(summary, _format_source_label(log, cutoff))
    log.notes.update(rotating=None)


def _record_purged_lines(log: Table, expired_df: DataFrame) -> None:
    """Record the line keys of expired rows so that a repeated load doesn't re-ingest them."""
    if key_columns := [name for name in LINE_KEY_COLUMNS if name in expired_df.columns]:
        lines_df = expired_df.select("id", "time_since_epoch", "date_day", *key_columns)
        purged_table = get_purged_lines_table(log).ensure(
            lines_df.drop(*key_columns).schema,
            by_day=True,
            extra=lines_df.select(key_columns).schema,
        )
        purged_table.append(
            lines_df.dropna(how="all", subset=key_columns), sort_by=["time_since_epoch"]
        )
