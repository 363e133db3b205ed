"""Running sums, minima and maxima over groups of any size.

A window function sorts an entire group in one task, which fails when the group is the whole table
or a hot key such as a busy gateway. This module range-partitions large groups into slices. Each
slice is processed independently, starting from a seed row that holds the aggregate of the group's
preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cachetally.operators.slices import slice_large_groups

# An aggregate function and its input column. The function must be able to merge its own partial
# results: F.sum, F.min or F.max.
Aggregate = tuple[Callable[[Column | str], Column], Column]


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, Aggregate],
    *,
    order: Sequence[str],
    groups: Sequence[str] = (),
    exclusive: bool = False,
    slice_by: Column | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add one column per running aggregate, computed within each group in ascending `order`.

    `order` should be unique within a group, because ties stay in the same slice. With
    `exclusive`, the current row is excluded, so the first row of each group gets null.

    `slice_by` supplies a natural slice ID: an integer that is non-decreasing in `order`, with a
    bounded number of rows per value. Without it, boundaries are sampled eagerly, which counts
    `df` unless `row_count` gives an upper bound on its size. The row count of the full table is
    a valid bound, and computing it reads no columns.
    """
    if slice_by is None:
        sliced, is_sliced = slice_large_groups(df, groups, order, row_count)
    else:
        sliced = df.withColumn("slice", slice_by)
        is_sliced = F.lit(True)
    input_columns = {name: value for name, (_, value) in aggregates.items()}
    sliced = sliced.withColumns({**input_columns, "_is_row": F.lit(True)})
    slice_window = (
        Window.partitionBy(*groups, "slice")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    )
    seed_rows = _aggregate_preceding_slices(
        sliced.filter(is_sliced), aggregates, groups
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(_build_window_columns(aggregates, slice_window))
        .filter("_is_row")
        .drop("slice", "_is_row")
    )


def with_row_number(
    df: DataFrame,
    output_column: str,
    *,
    order: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows consecutively from 1, like `row_number` but as a bigint."""
    return with_running_aggregates(
        df, {output_column: (F.sum, F.lit(1))}, order=order, groups=groups
    )


def _aggregate_preceding_slices(
    sliced: DataFrame, aggregates: Mapping[str, Aggregate], groups: Sequence[str]
) -> DataFrame:
    """Return one seed row per slice with the aggregates of the group's preceding slices."""
    # This window processes only one row per slice. Its last partition key is always true, and
    # only suppresses Spark's warning about an unpartitioned window when `groups` is empty.
    preceding_window = (
        Window.partitionBy(*groups, F.col("slice") >= -(2**63))
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.groupBy(*groups, "slice")
        .agg(
            *[agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()]
        )
        .withColumns(
            {
                **_build_window_columns(aggregates, preceding_window),
                "_is_row": F.lit(False),
            }
        )
    )


def _build_window_columns(
    aggregates: Mapping[str, Aggregate], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: agg_func(name).over(window) for name, (agg_func, _) in aggregates.items()
    }
