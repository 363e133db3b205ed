"""Range-partition rows into slices of similar size, so that no task sorts an entire large group.

Boundaries are sampled, which affects only load balancing: any boundaries give the same results.
They are embedded in the plan as literals, so a row's `slice` depends only on its key, and a task
retried after an executor failure receives the same rows.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cachetally.session import choose_partition_count

# Caps the size of the sample and of all per-slice data, regardless of the input size.
_MAX_SLICES = 2**16
_SAMPLED_KEYS_PER_SLICE = 16

_MIN_ROWS_PER_TASK = 1000
_MAX_ROWS_PER_SLICE = 4_000_000

# When slices are hash-partitioned, each task needs several to balance the load.
_HASHED_SLICES_PER_TASK = 4


def repartition_into_slices(
    df: DataFrame, order: Sequence[str], *, distinct: bool = False
) -> DataFrame:
    """Add a `slice` ID that increases with `order`, and repartition to one slice per partition.

    `order` should be unique. `distinct` deduplicates the rows first, since duplicates would all
    land in the same partition.
    """
    row_count = df.count()
    num_partitions = min(
        choose_partition_count(df.sparkSession, row_count),
        row_count // _MIN_ROWS_PER_TASK,
    )
    keyed = df.withColumns({"_key": F.struct(*order), "slice": F.lit(0)})
    boundaries = _sample_boundaries(keyed, row_count, num_partitions)
    sliced = _assign_slices(keyed, boundaries)
    return (sliced.distinct() if distinct else sliced).repartitionById(
        len(boundaries) + 1, "slice"
    )


def assign_sequence_numbers(
    sliced: DataFrame,
    output_column: str,
    order: Sequence[str],
    start: int,
    slice_sizes: Mapping[int, int] | None = None,
) -> tuple[DataFrame, int]:
    """Number rows consecutively from `start`, and return the result with its row count.

    `sliced` may be any subset of the output of `repartition_into_slices`. Rows stay in their
    partitions; only per-slice counts are collected to the driver, unless `slice_sizes` is given.
    """
    slice_sizes = Counter(
        dict(sliced.groupBy("slice").count().collect())
        if slice_sizes is None
        else slice_sizes
    )
    offsets = [0]
    for slice_id in range(max(slice_sizes, default=0)):
        offsets.append(offsets[-1] + slice_sizes[slice_id])
    slice_offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "slice"
    )
    row_number = F.row_number().over(Window.partitionBy("slice").orderBy(*order))
    return (
        sliced.withColumn(output_column, slice_offset + row_number + (start - 1)),
        slice_sizes.total(),
    )


def slice_large_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> tuple[DataFrame, Column]:
    """Add a `slice` ID that increases with `order` in large groups and is null in all others.

    Also returns a predicate matching the rows of large groups. `df` is counted unless
    `row_count` gives an upper bound on its size.
    """
    if row_count is None:
        row_count = df.count()
    group_hash_expr = f"xxhash64({', '.join(groups) or 0})"
    keyed = df.withColumn(
        "_key", F.struct(F.expr(f"{group_hash_expr} AS _group"), *order)
    )
    min_slices = _HASHED_SLICES_PER_TASK * choose_partition_count(
        df.sparkSession, row_count
    )
    boundaries = _sample_boundaries(keyed, row_count, min_slices)

    boundary_groups = [json.loads(boundary)["_group"] for boundary in boundaries]
    large_groups = {
        group for group, count in Counter(boundary_groups).items() if count > 1
    }
    is_large = F.expr(
        f"{group_hash_expr} IN ({', '.join(map(str, large_groups))})"
        if large_groups
        else "false"
    )
    large_group_boundaries = [
        key
        for key, group in zip(boundaries, boundary_groups, strict=True)
        if group in large_groups
    ]
    return (
        _assign_slices(
            keyed.withColumn("slice", F.when(is_large, 0)), large_group_boundaries
        ),
        is_large,
    )


def _sample_boundaries(keyed: DataFrame, row_count: int, min_slices: int) -> list[str]:
    """Return approximate quantiles of `_key` as JSON strings, in ascending order."""
    num_slices = min(
        max(min_slices, ceil(row_count / _MAX_ROWS_PER_SLICE)), row_count, _MAX_SLICES
    )
    if num_slices < 2:
        return []
    fraction = min(1.0, _SAMPLED_KEYS_PER_SLICE * num_slices / row_count)
    nth_boundary = f"to_json(get(keys, int(size(keys) / {num_slices} * n)))"
    (boundaries,) = (
        keyed.select("_key")
        .sample(fraction, seed=0)
        .selectExpr("sort_array(collect_list(_key)) AS keys")
        .selectExpr(
            f"array_compact(transform(sequence(1, {num_slices - 1}), n -> {nth_boundary}))"
        )
        .first()
    )
    return list(dict.fromkeys(boundaries))


def _assign_slices(keyed: DataFrame, boundaries: list[str]) -> DataFrame:
    """Set `slice` to the number of boundaries <= `_key`, by binary search with one step per bit."""
    keys_type = ArrayType(keyed.schema["_key"].dataType)
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        midpoint = F.get(F.from_json(F.lit(f"[{midpoints}]"), keys_type), "slice")
        in_upper_half = F.when(F.col("_key") >= midpoint, 1).otherwise(0)
        keyed = keyed.withColumn("slice", F.expr("2 * slice") + in_upper_half)
    return keyed.drop("_key")
