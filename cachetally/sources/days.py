"""Filter tables by day partition, and repartition rows to control output file sizes.

A day is an ISO date string, or None for rows with a null date. Strings are used because Python
dates end at year 9999, which a malformed log line can exceed. Per-day results are bounded in size
by the number of calendar days.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachetally.session import get_shuffle_partitions

Day = str | None

# AQE only splits a day once it exceeds the advisory partition size. To avoid straggler tasks in
# smaller writes too, days holding more than 1/16 of the write's rows are salted up front.
_PARTS_PER_WRITE = 16
_MIN_ROWS_PER_PART = 100_000

# Sorting takes about 10x a row's on-disk size in memory, so each sort covers less than a full file.
ROWS_PER_SORT = 1_000_000


def count_rows_per_day(rows: DataFrame) -> dict[Day, int]:
    """Return the row count for each day in `rows`."""
    counts_df = rows.groupBy("date_day").count()
    return dict(counts_df.selectExpr("CAST(date_day AS string)", "count").collect())


def collect_distinct_days(rows: DataFrame) -> list[Day]:
    """Return the distinct days in `rows`."""
    return list(count_rows_per_day(rows))


def day_partition_filter(days: Collection[Day]) -> Column:
    """Build a predicate matching `days` that Spark can use for partition pruning."""
    date_literals = ", ".join(f"DATE {day!r}" for day in days if day is not None)
    predicate = (
        F.expr(f"date_day IN ({date_literals})") if date_literals else F.lit(False)
    )
    return predicate | F.col("date_day").isNull() if None in days else predicate


def _count_day_splits(day_rows: int, total_rows: int) -> int:
    """Return the number of splits for a day with `day_rows` rows in a write of `total_rows`."""
    return ceil(day_rows / max(total_rows / _PARTS_PER_WRITE, _MIN_ROWS_PER_PART))


def lay_out(
    rows: DataFrame, sizes: Mapping[Day, int], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance by the row counts in `sizes`: small days share a task and large days are salted."""
    total_rows = sum(sizes.values())
    salt = F.lit(0)
    for day, day_rows in sizes.items():
        if (num_splits := _count_day_splits(day_rows, total_rows)) > 1:
            day_salt = F.pmod(F.xxhash64(*(sort_by or rows.columns)), F.lit(num_splits))
            salt = F.when(day_partition_filter([day]), day_salt).otherwise(salt)
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), 4 * _PARTS_PER_WRITE
    )
    rebalanced_df = rows.withColumn("_part", salt).hint(
        "rebalance", num_partitions, "date_day", "_part"
    )
    return rebalanced_df.drop("_part").sortWithinPartitions("date_day", *sort_by)


def in_files(
    rows: DataFrame, files: Mapping[str, int], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition rows with non-null dates so each day is written by exactly `files[day]` tasks."""
    offsets = accumulate(files.values(), initial=0)
    partition_ranges = {
        day: [offset, files[day]] for day, offset in zip(files, offsets, strict=False)
    }
    ranges_by_day = F.from_json(
        F.lit(json.dumps(partition_ranges)), "map<string,array<int>>"
    )
    day_range = ranges_by_day[F.col("date_day").cast("string")]
    partition_id = day_range[0] + F.pmod(
        F.hash(*(sort_by or rows.columns)), day_range[1]
    )
    repartitioned_df = rows.repartitionById(sum(files.values()), partition_id)
    return repartitioned_df.sortWithinPartitions("date_day", *sort_by)


def repartition_into_sort_runs(
    rows: DataFrame, files: Mapping[str, int], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Like `in_files`, but use one task per sorted run of up to about `ROWS_PER_SORT` rows."""
    row_counts = count_rows_per_day(rows)
    runs_per_day = {
        day: n * ceil(row_counts.get(day, 1) / (n * ROWS_PER_SORT))
        for day, n in files.items()
    }
    return in_files(rows, runs_per_day, sort_by)
