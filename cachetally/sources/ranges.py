"""Data-skipping filters that restrict a table scan to the value ranges of a given DataFrame.

The predicates are simple comparisons, so Parquet min/max statistics can skip whole files and pages.
The cost of looking up incoming rows then scales with the size of the load rather than the table.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachetally.operators.joins import broadcast_if_small
from cachetally.sources.days import day_partition_filter

Range = tuple[Any, Any]

_MAX_RANGES = 32

# Values are bucketed on a log scale by distance from the maximum. This gives recent values fine
# resolution and yields at most 12,000 buckets for any set of 64-bit values.
_CELLS_PER_LOG = 256


def compute_covering_ranges(
    df: DataFrame, low_col: str, high_col: str | None = None
) -> list[Range]:
    """Return a small set of ranges that cover the numeric values in `df`, excluding wide gaps.

    The ranges cover each `low_col` value, or each interval from `low_col` to `high_col` if given.
    """
    distance_from_max = df.agg(F.max(low_col)).scalar().cast("double") - F.col(low_col)
    bucketed_df = df.dropna(subset=low_col).select(
        F.floor(F.log1p(distance_from_max) * _CELLS_PER_LOG).alias("cell"),
        F.col(low_col).alias("low"),
        F.col(high_col or low_col).alias("high"),
    )
    bounds = sorted(
        bucketed_df.groupBy("cell")
        .agg(F.min("low"), F.max("high"))
        .drop("cell")
        .collect()
    )
    lows = [low for low, _ in bounds]
    highs = list(accumulate([high for _, high in bounds], max))
    gaps = [(lows[i] - highs[i - 1], i) for i in range(1, len(bounds))]
    split_points = [i for gap, i in sorted(gaps)[1 - _MAX_RANGES :] if gap > 0]
    return [
        (lows[start], highs[stop - 1])
        for start, stop in pairwise(sorted({0, *split_points, len(bounds)}))
    ]


def overlaps(
    ranges: Sequence[Range], low_col: str, high_col: str | None = None
) -> Column:
    """Build a predicate testing whether `low_col`, or `[low_col, high_col]`, overlaps any range."""
    predicates = [
        (F.col(high_col or low_col) >= lower) & (F.col(low_col) <= upper)
        for lower, upper in ranges
    ]
    return reduce(or_, predicates, F.lit(False))


def build_bounds_filter(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate restricting each of `columns` to its min/max range in `df`."""
    return _within_ranges(columns, df.agg(*map(_min_max, columns)).first())


def prune_to_request_bounds(
    stored_df: DataFrame, requests_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Filter `stored_df` to the days, time ranges and `key_columns` bounds of `requests_df`."""
    days = F.collect_set(F.col("date_day").cast("string"))
    days, *key_bounds = requests_df.agg(days, *map(_min_max, key_columns)).first()
    time_filter = overlaps(
        compute_covering_ranges(requests_df, "time_since_epoch"), "time_since_epoch"
    )
    return stored_df.filter(
        day_partition_filter(days)
        & time_filter
        & _within_ranges(key_columns, key_bounds)
    )


def exclude_stored_requests(
    stored_df: DataFrame, requests_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Drop requests that already exist in `stored_df`, matching on time and `key_columns`.

    Returns `requests_df` itself in the common case where pruning leaves no candidate matches.
    """
    join_key = ["time_since_epoch", *key_columns]
    candidates_df = prune_to_request_bounds(stored_df, requests_df, key_columns).select(
        join_key
    )
    if candidates_df.isEmpty():
        return requests_df
    # Semi join first so Spark can broadcast a small load instead of shuffling the table.
    duplicates_df = broadcast_if_small(
        candidates_df.join(requests_df, join_key, "left_semi")
    )
    return requests_df.join(duplicates_df, join_key, "left_anti")


def _min_max(column: str) -> Column:
    return F.array(F.min(column), F.max(column))


def _within_ranges(columns: Sequence[str], ranges: Sequence[Range]) -> Column:
    predicate = F.lit(True)
    for name, (lower, upper) in zip(columns, ranges, strict=True):
        predicate &= F.col(name).between(F.lit(lower), F.lit(upper))
    return predicate
