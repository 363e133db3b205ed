"""Partition documents into shards of equal byte size by histogram sort (Kale and Krishnan 1993).

The splitter search reads only keys and sizes. Each pass counts the exact bytes between candidate
boundaries, and the next refines the histogram wherever a splitter is still too far from its
target. The documents themselves are then shuffled once.
"""

import json
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cachetally.scratch import materialise
from cachetally.session import get_shuffle_partitions

# Bytes per record in a shard, in addition to its text.
RECORD_OVERHEAD = 16

# A sort key is the row's 64-bit order value followed by an 18-digit tiebreaker.
_KEY_TYPE = "decimal(38,0)"
_TIEBREAKER_RANGE = 10**18

_PROBES_PER_PASS = 2048
_MIN_PROBES_PER_SPLITTER = 4

# Ranges within a shard exist only for parallelism, so they tolerate more skew than shards do.
_RANGE_TOLERANCE = 0.25
_RANGE_BYTES = 512 * 2**20

# Bounds the number of probes and bins per pass, regardless of corpus size.
_MAX_RANGES = 2**15


class _Bin(NamedTuple):
    """Histogram bin summarising the rows between two adjacent probe keys."""

    least: int
    greatest: int
    size: int
    rows: int


def record_size() -> Column:
    """Return a document's size in a shard in bytes, including the record overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def shard(
    docs: DataFrame,
    num_shards: int,
    *,
    order: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add a zero-based `shard` id and `slot`, the consecutive row index within the shard.

    Shards and slots follow the integer expression `order`, ascending with nulls first. The
    default is a hash of `doc_id`, which shuffles the corpus deterministically. Each shard boundary
    is within `tolerance` times the shard size of its target, or else at the nearest document
    boundary.

    Ties in `order` are broken by a hash and may span shards, as may heavily duplicated rows. A
    null text counts as `RECORD_OVERHEAD` bytes. Some shards stay empty if documents are too few
    or too large. A large shard is sorted as several range partitions, one per task.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    records = docs.select(
        F.struct("*").alias("row"),
        record_size().alias("size"),
        (F.xxhash64("doc_id") if order is None else order).cast("long").alias("order"),
        F.xxhash64("doc_id", "text").alias("tie"),
    )
    keys = _materialise_keys(records)
    (total_bytes,) = keys.selectExpr("coalesce(sum(size), 0)").first()
    target_tasks = max(
        get_shuffle_partitions(docs.sparkSession), total_bytes / _RANGE_BYTES
    )
    ranges_per_shard = ceil(min(target_tasks, _MAX_RANGES) / num_shards)
    num_ranges = num_shards * ranges_per_shard
    split_tolerances = [
        (
            _RANGE_TOLERANCE / num_ranges
            if split_idx % ranges_per_shard
            else tolerance / num_shards
        )
        for split_idx in range(1, num_ranges)
    ]
    bins, skew_threshold = (
        _build_refined_histogram(keys, split_tolerances),
        _RANGE_TOLERANCE * total_bytes / num_ranges,
    )
    if any(
        b.least == b.greatest and b.rows > 1 and b.size > skew_threshold for b in bins
    ):
        # Salt hot keys by row position, since nothing else distinguishes duplicates.
        # Positions are nondeterministic until materialised.
        records = materialise(
            records.withColumn("tie", F.xxhash64(F.monotonically_increasing_id()))
        )
        bins = _build_refined_histogram(_materialise_keys(records), split_tolerances)
    return _repartition_by_range(
        _with_sort_key(records), bins, num_ranges, ranges_per_shard
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `shard` as Parquet partitioned by shard, with files in `slot` order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_sort_key(records: DataFrame) -> DataFrame:
    order = F.expr(f"coalesce(CAST(`order` AS decimal(19,0)), {-(2**63) - 1})")
    return records.withColumn(
        "key",
        (order * _TIEBREAKER_RANGE + F.pmod("tie", _TIEBREAKER_RANGE)).cast(_KEY_TYPE),
    )


def _materialise_keys(records: DataFrame) -> DataFrame:
    return materialise(_with_sort_key(records).select("key", "size"))


def _build_refined_histogram(
    keys: DataFrame, split_tolerances: list[float]
) -> list[_Bin]:
    """Refine bins to put an edge within each split's tolerance, a fraction of total bytes."""
    bins = _build_histogram(keys, [])
    while bins:
        splits = _find_nearest_edges(bins, len(split_tolerances) + 1)
        bins_to_refine = Counter(
            split_bin
            for (split_bin, _, error), max_error in zip(
                splits, split_tolerances, strict=True
            )
            if error > max_error and split_bin.least < split_bin.greatest
        )
        if not bins_to_refine:
            break
        probes = {
            key
            for split_bin, _, _ in splits
            for key in (split_bin.least, split_bin.greatest + 1)
        }
        probes_per_split = max(
            _MIN_PROBES_PER_SPLITTER, _PROBES_PER_PASS // bins_to_refine.total()
        )
        for split_bin, num_splits in bins_to_refine.items():
            width, num_probes = (
                split_bin.greatest - split_bin.least,
                num_splits * probes_per_split,
            )
            probes.update(
                split_bin.greatest - width * i // num_probes for i in range(num_probes)
            )
        bins = _build_histogram(keys, sorted(probes))
    return bins


def _build_histogram(keys: DataFrame, probes: list[int]) -> list[_Bin]:
    bin_stats = _with_range_id(keys, probes).groupBy("range")
    bin_stats = bin_stats.agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    ).drop("range")
    return sorted(_Bin(*map(int, row)) for row in bin_stats.collect())


def _find_nearest_edges(
    bins: list[_Bin], num_ranges: int
) -> list[tuple[_Bin, int, float]]:
    """Return each ideal split's bin, nearest edge index and error as a fraction of total bytes."""
    byte_offsets = [0, *accumulate(b.size for b in bins)]
    splits = []
    for split_idx in range(1, num_ranges if bins else 0):
        target = byte_offsets[-1] * split_idx / num_ranges
        bin_idx = bisect_right(byte_offsets, target) - 1
        edge = (
            bin_idx
            if target - byte_offsets[bin_idx] <= byte_offsets[bin_idx + 1] - target
            else bin_idx + 1
        )
        splits.append(
            (bins[bin_idx], edge, abs(byte_offsets[edge] - target) / byte_offsets[-1])
        )
    return splits


def _repartition_by_range(
    keyed_df: DataFrame, bins: list[_Bin], num_ranges: int, ranges_per_shard: int
) -> DataFrame:
    edges = [0, *(edge for _, edge, _ in _find_nearest_edges(bins, num_ranges))]
    splitters = [
        bins[edge - 1].greatest + 1 if edge else bins[0].least for edge in edges[1:]
    ]
    row_offsets = [0, *accumulate(b.rows for b in bins)]
    slot_offsets = [
        row_offsets[edge] - row_offsets[edges[range_id - range_id % ranges_per_shard]]
        for range_id, edge in enumerate(edges)
    ]
    position = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    row = (
        F.col("row")
        .withField("shard", F.expr(f"int(range div {ranges_per_shard})"))
        .withField(
            "slot",
            F.get(_array_literal(slot_offsets, "bigint"), "range") + F.col("position"),
        )
    )
    return (
        _with_range_id(keyed_df, splitters)
        .repartitionById(num_ranges, "range")
        .withColumn("position", position)
        .select(row.alias("row"))
        .select("row.*")
    )


def _with_range_id(keyed_df: DataFrame, boundaries: list[int]) -> DataFrame:
    """Add `range`, the number of sorted `boundaries` at or below `key`, using binary search."""
    keyed_df = keyed_df.withColumn("range", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        pivot = F.get(
            _array_literal(boundaries[2**bit - 1 :: 2 ** (bit + 1)], _KEY_TYPE), "range"
        )
        in_upper_half = F.when(F.col("key") >= pivot, 1).otherwise(0)
        keyed_df = keyed_df.withColumn("range", 2 * F.col("range") + in_upper_half)
    return keyed_df


def _array_literal(values: list[int], element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
