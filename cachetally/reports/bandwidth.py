"""Uplink bandwidth for capacity planning and billing, with and without the cache."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.functions import clock
from cachetally.functions.measures import zero_if_null
from cachetally.functions.status import is_saved

_SLOT_SECONDS = 300
_SLOT_MS = 1000 * _SLOT_SECONDS
_SLOTS_PER_DAY = clock.DAY // _SLOT_SECONDS
_LINKS = ("client", "uplink")


def uplink_bandwidth_saved(log: DataFrame, percentile: int = 95) -> DataFrame:
    """Return the given percentile and peak of five-minute rates per UTC day and month, in bit/s.

    The client rate is what the uplink would carry without a cache; the uplink rate excludes hits
    and denials. Each reply's bytes are spread evenly over its response time. Idle slots count as 0,
    and the percentile is exact (nearest-rank method).
    """
    day = clock.date_from_epoch_days(F.floor(F.col("slot") / _SLOTS_PER_DAY))
    periods_expr = (
        "stack(2, 'day', day, 1, 'month', trunc(day, 'month'), day(last_day(day)))"
    )
    # collect_list is bounded: a month has fewer than 9,000 slots, regardless of log size.
    sorted_slot_bytes = (
        _bytes_per_slot(log)
        .withColumn("day", day)
        .selectExpr(*_LINKS, f"{periods_expr} AS (period, period_start, days)")
        .groupBy("period", "period_start", "days")
        .agg(
            *[
                F.sort_array(F.collect_list(link), asc=False).alias(link)
                for link in _LINKS
            ]
        )
    )
    percentile_index = F.expr(
        f"int(days * {_SLOTS_PER_DAY * (100 - percentile)} div 100)"
    )
    return sorted_slot_bytes.select(
        "period",
        "period_start",
        *[
            (zero_if_null(F.get(link, index)) * 8 / _SLOT_SECONDS).alias(
                f"{link}_{name}_bps"
            )
            for name, index in ((f"p{percentile}", percentile_index), ("peak", 0))
            for link in _LINKS
        ],
    )


def _bytes_per_slot(log: DataFrame) -> DataFrame:
    """Prorate reply bytes across slots, pre-aggregating by first and last slot before exploding."""
    duration = F.greatest("response_time", F.lit(0))
    slot_ranges = (
        log.filter(
            (F.col("reply_size") > 0)
            & F.col("time_since_epoch").between(0, clock.MAX_EPOCH_SECONDS)
        )
        .select(
            (clock.epoch_millis() - duration).alias("start"),
            F.greatest(duration, F.lit(1)).alias("ms"),
            F.col("reply_size").cast("double").alias("size"),
            is_saved().eqNullSafe(True).alias("is_saved"),
        )
        .withColumn("first", F.expr(f"floor(start / {_SLOT_MS})"))
        .withColumn("last", F.expr(f"floor((start + ms - 1) / {_SLOT_MS})"))
        .groupBy("first", "last", "is_saved")
        .agg(
            F.expr(
                f"sum(size * least(ms, (first + 1) * {_SLOT_MS} - start) / ms) AS in_first"
            ),
            F.expr(f"sum(size * {_SLOT_MS} / ms) AS in_between"),
            F.expr(f"sum(size * (start + ms - last * {_SLOT_MS}) / ms) AS in_last"),
        )
    )
    share = (
        "CASE slot WHEN first THEN in_first WHEN last THEN in_last ELSE in_between END"
    )
    return (
        slot_ranges.withColumn("slot", F.explode(F.sequence("first", "last")))
        .groupBy("slot")
        .agg(
            F.expr(f"sum({share}) AS client"),
            F.expr(f"sum(IF(is_saved, 0, {share})) AS uplink"),
        )
    )
