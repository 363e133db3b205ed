"""Incrementally maintained tables, updated every batch at a cost proportional to the batch size.

Parquet can't update a row without rewriting its file, so an upsert's cost grows with the day
partitions it touches. A live table is instead a view that merges the rows of a companion table on
read. Batches only append to that table, and a day partition is compacted after
`BATCHES_PER_MERGE` batches have written to it.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cachetally.scratch import cached
from cachetally.sources.days import day_partition_filter, count_rows_per_day
from cachetally.sources.upserts import (
    is_applied,
    commit_progress,
    replace_days,
    apply_pending_commit,
)
from cachetally.sources.warehouse import Table
from cachetally.streaming.batches import MicroBatch

BATCHES_PER_MERGE = 60


class LiveTable:
    """Maintains `table` as a merge-on-read view defined by the `show` query.

    `columns` is the schema of the underlying rows and must include `date_day`. `show` and `merge`
    are SQL queries over `{rows}`. `merge` compacts the rows, and must preserve their columns,
    their days and the result of `show`.
    """

    def __init__(self, table: Table, columns: StructType, merge: str, show: str):
        self._parts = table.companion("parts")
        self._merge = merge
        self._lease = self._parts.lease()
        with self._lease:
            self._parts.ensure(
                StructType([*columns, StructField("batch", StringType())]), by_day=True
            )
            self._parts.find_unlisted_days()
            table.define_view(show, self._parts)

    def add(self, batch: MicroBatch, rows: DataFrame) -> None:
        """Idempotently append `rows`, which must be derived from `batch` alone."""
        with self._lease:
            if not is_applied(
                self._parts, batch.progress_in(apply_pending_commit(self._parts))
            ):
                self._append(batch, rows)
            self._merge_due_days()

    def _append(self, batch: MicroBatch, rows: DataFrame) -> None:
        batch_key = f"{batch.checkpoint} {batch.number}"
        with cached(rows.withColumn("batch", F.lit(batch_key))) as new_df:
            rows_per_day = count_rows_per_day(new_df)
            if batch.may_repeat:
                existing_df = self._parts.read().filter(
                    day_partition_filter(rows_per_day) & (F.col("batch") == batch_key)
                )
                new_df = (
                    new_df
                    if existing_df.isEmpty()
                    else new_df.exceptAll(existing_df.select(new_df.columns))
                )
            self._parts.append(new_df, sizes=rows_per_day)
        unmerged_counts = self._unmerged_batches() + Counter(rows_per_day.keys())
        commit_progress(
            self._parts,
            batch.progress_in(self._parts),
            unmerged=list(unmerged_counts.items()),
        )

    def _merge_due_days(self) -> None:
        unmerged_counts = self._unmerged_batches()
        if days_to_merge := [
            day
            for day, num_batches in unmerged_counts.items()
            if num_batches >= BATCHES_PER_MERGE
        ]:
            rows = self._parts.read().filter(day_partition_filter(days_to_merge))
            replace_days(self._parts, rows.sparkSession.sql(self._merge, rows=rows))
            self._parts.notes.update(
                unmerged=[
                    entry
                    for entry in unmerged_counts.items()
                    if entry[0] not in days_to_merge
                ]
            )

    def _unmerged_batches(self) -> Counter:
        return Counter(dict(self._parts.notes.get("unmerged", [])))


def create_live_totals_table(
    table: Table,
    columns: StructType,
    key: Sequence[str],
    show: str = "SELECT * FROM totals",
) -> LiveTable:
    """Create a live table of sums grouped by `key`. `show` defines the view over these `totals`."""
    sum_exprs = [f"sum({name}) AS {name}" for name in columns.names if name not in key]
    # The partition column goes last, as in every table partitioned by day.
    select_exprs = [
        *[name for name in key if name != "date_day"],
        *sum_exprs,
        "date_day",
    ]
    merge = f"SELECT {', '.join(select_exprs)} FROM {{rows}} GROUP BY {', '.join(key)}"
    return LiveTable(table, columns, merge, f"WITH totals AS ({merge}) {show}")
