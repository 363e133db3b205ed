"""Upsert into tables of additive totals with exactly-once semantics."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from cachetally.operators.rollup import sum_by
from cachetally.session import get_shuffle_partitions
from cachetally.sources.days import Day, day_partition_filter, count_rows_per_day
from cachetally.sources.upserts import (
    Progress,
    is_applied,
    replace_days,
    replace_days_in_pieces,
    apply_pending_commit,
)
from cachetally.sources.warehouse import Table

# Staging one file per task and day avoids a second shuffle after aggregation. This pays off for
# large inputs, as long as the file count stays low enough to list and commit.
_MIN_ROWS_FOR_PIECES = 1_000_000
_MAX_PIECES = 50_000


def upsert_totals(
    table: Table,
    totals_df: DataFrame,
    key: Sequence[str],
    progress: Progress,
    *,
    also_merge: Collection[Day] = (),
) -> None:
    """Add `totals_df` to the stored totals by `key`, unless `progress` was already applied.

    Only the day partitions in `totals_df` or `also_merge` are read and rewritten, leaving one row
    per key. `totals_df` may contain duplicate keys, so it needs no pre-aggregation. It is scanned
    first to find its days, so cache it if it is expensive to compute.
    """
    apply_pending_commit(table.ensure(totals_df.schema, by_day=True))
    if is_applied(table, progress):
        return
    row_counts = count_rows_per_day(totals_df)
    affected_days = {*row_counts, *also_merge}
    stored_df = table.read().filter(day_partition_filter(affected_days))
    combined_df = stored_df.select(totals_df.columns).unionByName(totals_df)
    is_large = sum(row_counts.values()) + stored_df.count() >= _MIN_ROWS_FOR_PIECES
    estimated_files = len(affected_days) * get_shuffle_partitions(table.spark)
    replace_fn = (
        replace_days_in_pieces
        if is_large and estimated_files <= _MAX_PIECES
        else replace_days
    )
    replace_fn(table, sum_by(combined_df, key), progress=progress)
