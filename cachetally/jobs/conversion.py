"""Copy or convert an existing log or summary to a new table, preserving ids."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from cachetally.jobs.log_table import open_log
from cachetally.operators.cleaning import recompute_dates, reduce_urls_to_domains
from cachetally.schema import LOG_SCHEMA, SUMMARY_SCHEMA, conform_to_schema
from cachetally.sources.warehouse import Table


def copy_log(source: DataFrame, target: Table, **notes: object) -> Table:
    """Copy a log to a day-partitioned table. `notes` are saved as the copy is marked complete."""
    return _write_log(
        conform_to_schema(source, LOG_SCHEMA, "the source"), target, **notes
    )


def migrate_full_urls(source: DataFrame, target: Table) -> Table:
    """Migrate a log with full URLs to the current format, which stores only domains."""
    return _write_log(
        reduce_urls_to_domains(conform_to_schema(source, LOG_SCHEMA, "the source")),
        target,
    )


def convert_time_zone(source: DataFrame, target: Table, time_zone: str) -> Table:
    """Copy a log, recomputing its date and time-of-day columns in `time_zone`."""
    return _write_log(
        recompute_dates(conform_to_schema(source, LOG_SCHEMA, "the source"), time_zone),
        target,
        time_zone,
    )


def copy_summary(source: DataFrame, target: Table, **notes: object) -> Table:
    """Copy a summary of purged rows as is, partitioned by day; `rotate` merges duplicate keys."""
    rows = conform_to_schema(source, SUMMARY_SCHEMA, "the source")
    create_table = partial(target.ensure, SUMMARY_SCHEMA, by_day=True)
    return _populate_target(target, rows, create_table, holds_purged_rows=True, **notes)


def _write_log(
    rows: DataFrame, target: Table, time_zone: str | None = None, **notes: object
) -> Table:
    create_table = partial(
        open_log, target, time_zone, extra=rows.drop(*LOG_SCHEMA.names).schema
    )
    return _populate_target(target, rows, create_table, sort_by=["id"], **notes)


def _populate_target(
    target: Table,
    rows: DataFrame,
    create_table: Callable,
    sort_by: Sequence[str] = (),
    **notes: object,
) -> Table:
    """Write `rows` to `target`, which must be empty or left over from an interrupted conversion."""
    with target.lease():
        if (
            target.exists()
            and not target.notes.get("converting")
            and not target.read().isEmpty()
        ):
            raise ValueError(f"{target.full_name} already holds rows; name a new table")
        create_table()
        target.notes.update(converting=True)
        target.overwrite_days(rows, sort_by)
        target.notes.update(converting=False, **notes)
    return target
