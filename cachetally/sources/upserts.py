"""Crash-safe read-modify-write updates of table partitions.

Spark overwrites a partition by deleting it and then moving the new files in, so a crash in between
would lose rows permanently. New rows are therefore written to a staging table first, and the change
is committed with a single atomic update of the table's metadata. The copy from staging to the
target is idempotent and can be retried until it succeeds.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cachetally.sources.days import repartition_into_sort_runs
from cachetally.sources.warehouse import Table

_ALL_ROWS = "all rows"


class Progress(NamedTuple):
    """A source's high-water mark in a table: a batch id, line number or row id."""

    source: str
    position: int


def get_committed_positions(table: Table) -> dict[str, int]:
    """Return the last committed position of each source."""
    return table.notes.get("applied", {})


def is_applied(table: Table, progress: Progress) -> bool:
    """Return whether the source has already been committed up to this position."""
    last_position = get_committed_positions(table).get(progress.source)
    return last_position is not None and progress.position <= last_position


def commit_progress(
    table: Table, progress: Progress | None, **metadata: object
) -> None:
    """Atomically commit `progress`, if given, together with any additional `metadata`."""
    positions = get_committed_positions(table) | dict([progress] if progress else [])
    table.notes.update(applied=positions, **metadata)


def remove_source_progress(table: Table, source: str) -> None:
    """Remove the committed position of a source that can never be replayed."""
    positions = get_committed_positions(table)
    if positions.pop(source, None) is not None:
        table.notes.update(applied=positions)


def apply_pending_commit(table: Table) -> Table:
    """Apply any committed change still in staging. Call this before relying on the table's rows."""
    if change := table.notes.get("staged"):
        staging_table = _ensure_staging_table(table, change)
        if change == _ALL_ROWS:
            table.overwrite(staging_table.read())
        elif "concatenate" in change:
            table.concatenate_days(staging_table, change["concatenate"])
        elif "partitions" in change:
            table.drop_partitions(change["partitions"])
            table.append(staging_table.read(), change["sort_by"])
        else:
            table.overwrite_days(staging_table.read(), **change)
        table.notes.update(staged=None)
        staging_table.clear()
    return table


def replace_days(
    table: Table,
    rows: DataFrame,
    *,
    progress: Progress | None = None,
    sort_by: Sequence[str] = (),
    files: Mapping[str, int] | None = None,
) -> None:
    """Overwrite the day partitions present in `rows`, which may be derived from the table itself.

    `progress` is committed atomically with the change. Other arguments match `Table.overwrite_days`,
    except that with `files`, a file too large for a single sort contains multiple sorted runs.
    """
    table.require_stored_by_day()
    if files:
        _commit(
            table,
            repartition_into_sort_runs(rows, files, sort_by),
            {"concatenate": files},
            progress,
        )
    else:
        _commit(table, rows, {"sort_by": list(sort_by)}, progress)


def replace_days_in_pieces(
    table: Table, rows: DataFrame, *, progress: Progress | None
) -> None:
    """Like `replace_days`, but without a shuffle: stage one file per task and day, then compact."""
    table.require_stored_by_day()
    _commit(table, rows, {"concatenate": {}}, progress)


def replace_all(table: Table, rows: DataFrame) -> None:
    """Overwrite the whole table with `rows`, which may be derived from the table itself."""
    _commit(table, rows, _ALL_ROWS, progress=None)


def replace_partitions(
    table: Table,
    partition_values: Collection[int],
    rows: DataFrame,
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite the given partitions with `rows`, which may be derived from those partitions."""
    _commit(
        table,
        rows,
        {"partitions": list(partition_values), "sort_by": list(sort_by)},
        progress=None,
    )


def _ensure_staging_table(table: Table, change: dict | str) -> Table:
    if "concatenate" not in change:
        return table.companion("staged")
    table_df = table.read()
    partition_schema = table_df.select("date_day").schema
    data_schema = table_df.drop("date_day").schema
    return table.companion("staged_days").ensure(
        partition_schema, by_day=True, extra=data_schema
    )


def _commit(
    table: Table, rows: DataFrame, change: dict | str, progress: Progress | None
) -> None:
    table.require_own_files()
    _ensure_staging_table(table, change).extend(table.schema).overwrite(rows)
    commit_progress(table, progress, staged=change)
    apply_pending_commit(table)
