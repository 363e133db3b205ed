"""Rollups with a common schema for detail and summary rows, so reports can use either or both."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cachetally.schema import SUMMARY_SCHEMA, SUMMARY_KEY
from cachetally.session import get_shuffle_partitions


def with_weights(df: DataFrame) -> DataFrame:
    """Add the weight columns `n` and `bytes` to log rows; return summary rows unchanged."""
    if "reply_size" not in df.columns:
        return df
    return df.withColumns({"n": F.expr("1L"), "bytes": F.col("reply_size")})


def sum_by(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by `key` and sum every other column. Null keys are grouped like any other value."""
    return df.groupBy(*key).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in key]
    )


def summarise(df: DataFrame, key: Sequence[str] = SUMMARY_KEY) -> DataFrame:
    """Aggregate log or summary rows by `key`. `bytes` is null if all sizes in a group are null."""
    return sum_by(with_weights(df).select(*key, "n", "bytes"), key)


def union_log_and_summary(log: DataFrame, summary: DataFrame) -> DataFrame:
    """Union the log and its summary into the full request history, using the summary schema."""
    return (
        with_weights(log)
        .select(SUMMARY_SCHEMA.names)
        .unionByName(summary.select(SUMMARY_SCHEMA.names))
    )


def aggregate_with_subtotals(
    df: DataFrame, parent: str, child: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate `measures` by `parent` and `child`, with `parent` subtotals flagged by `is_total`.

    `df` is scanned once. Unlike with grouping sets, a downstream filter on `parent` is pushed
    down to the scan.
    """
    exploded = df.withColumn("is_total", F.explode(F.array(F.lit(False), F.lit(True))))
    child_key = F.when(~F.col("is_total"), F.col(child)).alias(child)
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return exploded.groupBy(parent, "is_total", child_key).agg(*agg_exprs)


def aggregate_with_daily_totals(
    df: DataFrame, child: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate `measures` by day and `child`, adding the daily totals as `day_<name>` columns.

    Daily totals are replicated to every salt, so no task has to process an entire day.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salts = F.expr(
        f"IF(is_total, sequence(0, {num_salts - 1}), array(pmod(hash({child}), {num_salts})))"
    )
    salted_window = Window.partitionBy("date_day", "salt")
    daily_totals = {
        f"day_{name}": F.max(F.when(F.col("is_total"), F.col(name)))
        for name in measures
    }
    return (
        aggregate_with_subtotals(df, "date_day", child, measures)
        .withColumn("salt", F.explode(salts))
        .withColumns(
            {name: total.over(salted_window) for name, total in daily_totals.items()}
        )
        .filter("NOT is_total")
        .drop("is_total", "salt")
    )
