"""Aggregates over weighted rows, where each row represents `n` requests totalling `bytes`."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_requests(condition: Column | None = None) -> Column:
    """Count the matching requests, returning null if there are none."""
    return F.sum("n" if condition is None else F.when(condition, F.col("n")))


def sum_traffic(condition: Column | None = None) -> Column:
    """Sum the bytes of the matching requests, returning null if none has a known size."""
    return F.sum("bytes" if condition is None else F.when(condition, F.col("bytes")))


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in `value` with 0."""
    return F.coalesce(value, F.lit(0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if either is null or `total` is 0."""
    return F.try_divide(part, total) * 100


def descending(integer_col: Column | str) -> Column:
    """Return a reverse-order sort key. Unlike negation, bitwise NOT cannot overflow."""
    return F.bitwise_not(integer_col)
