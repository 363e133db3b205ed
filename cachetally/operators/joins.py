"""Null-safe joins that handle data skew by salting hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cachetally.operators.running import Aggregate
from cachetally.scratch import materialise
from cachetally.session import get_shuffle_partitions, choose_partition_count

_MAX_BROADCAST_BYTES = 32 * 1024**2
_BYTES_PER_VALUE = 16

# A key is hot if its row count exceeds this fraction of the average row count per task.
_HOT_KEY_TASK_FRACTION = 0.25


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialise `rows` and add a broadcast hint if its estimated size is within the threshold."""
    rows = materialise(rows)
    return (
        F.broadcast(rows)
        if _estimate_size_in_bytes(rows) <= _MAX_BROADCAST_BYTES
        else rows
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `key` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    )
    return joined.drop(*right_aliases.values())


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the skewed keys, with the number of salt buckets each needs in `salts`.

    The result has a broadcast hint, since it holds at most four rows per task for any input.
    """
    row_count = rows.count()
    threshold = max(
        1.0,
        row_count
        / choose_partition_count(rows.sparkSession, row_count)
        * _HOT_KEY_TASK_FRACTION,
    )
    salt_counts = rows.groupBy(*key).agg(
        F.ceil(F.count("*") / threshold).cast("int").alias("salts")
    )
    return F.broadcast(materialise(salt_counts.filter("salts > 1")))


def with_salt_counts(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add each key's `salts` count from `find_hot_keys`, defaulting to 1 if the key isn't hot."""
    key = hot_keys.drop("salts").columns
    return null_safe_join(rows, hot_keys, key, "left").fillna(1, ["salts"])


def hash_salt(spread_by: str, salt_count_column: str = "salts") -> Column:
    """Return a hash-based salt for each row on the large side of a join."""
    return F.pmod(F.xxhash64(spread_by), salt_count_column).cast("int")


def explode_salts(salt_count_column: str = "salts") -> Column:
    """Replicate each row on the lookup side of a join once per salt of its key."""
    return F.explode(F.sequence(F.lit(0), F.col(salt_count_column) - 1))


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    max_broadcast_bytes: int = _MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join `rows` to a lookup `table`, using a broadcast join if it is small, else a salted join.

    `table` must have one row per key. `how` may be any join type that drops the unmatched rows
    of `table`.
    """
    table = materialise(table)
    if _estimate_size_in_bytes(table) <= max_broadcast_bytes:
        return null_safe_join(rows, F.broadcast(table), key, how)
    hot_keys = find_hot_keys(rows, key)
    rows = with_salt_counts(rows, hot_keys).withColumn("salt", hash_salt(spread_by))
    table = with_salt_counts(table, hot_keys).withColumn("salt", explode_salts())
    return null_safe_join(rows, table, [*key, "salt"], how).drop("salts", "salt")


def with_group_aggregates(
    rows: DataFrame,
    aggregates: Mapping[str, Aggregate],
    *,
    groups: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add each group's aggregates to its rows without shuffling the group into one partition.

    Rows are salted by a hash of `spread_by`. A group's totals are replicated only for the salts
    that occur in it, so they never outnumber its rows.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)))
    group_window = Window.partitionBy(*groups)
    totals = salted.groupBy(*groups, "_salt").agg(
        *[
            agg_func(agg_func(value)).over(group_window).alias(name)
            for name, (agg_func, value) in aggregates.items()
        ]
    )
    return null_safe_join(salted, totals, [*groups, "_salt"]).drop("_salt")


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    variable_length_columns = [
        name for name, dtype in rows.dtypes if dtype.startswith(("string", "binary"))
    ]
    length_exprs = [
        f"ifnull(octet_length(`{name}`), 0)" for name in variable_length_columns
    ]
    row_size_expr = " + ".join(
        [f"{_BYTES_PER_VALUE * len(rows.columns)}L", *length_exprs]
    )
    return rows.selectExpr(f"ifnull(sum({row_size_expr}), 0)").first()[0]
