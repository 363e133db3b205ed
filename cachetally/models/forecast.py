"""Forecast a week of hourly request load for capacity planning."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cachetally.functions import clock
from cachetally.functions.measures import zero_if_null

_HOURS_PER_WEEK = 7 * 24

# Counts further than this many median absolute deviations from the median are outages or bursts.
_OUTLIER_DEVIATIONS = 3

# The trend slope is shrunk towards zero, and ignored unless it exceeds this many standard errors.
_TREND_DEVIATIONS = 3


def forecast_hourly_requests(
    log: DataFrame, first_day: date, training_weeks: int = 3
) -> DataFrame:
    """Return forecast and actual requests for each UTC hour of the week starting on `first_day`.

    The forecast is the hour's working-day or weekend baseline plus day-of-week seasonality, all
    multiplied by the expected growth. Training uses only the `training_weeks` before `first_day`.
    The hourly aggregation is the only step whose cost grows with the size of the log.
    """
    first_hour = (first_day - date(1970, 1, 1)).days * 24
    hourly_counts = _hourly_counts(
        log, first_hour - training_weeks * _HOURS_PER_WEEK, first_hour + _HOURS_PER_WEEK
    )
    week = F.floor((F.col("hour") - first_hour) / _HOURS_PER_WEEK)
    return (
        hourly_counts.withColumns(
            {"week": week, "seen": F.when(week < 0, F.col("actual_requests"))}
        )
        .transform(_with_baseline_load)
        .transform(_with_weekly_trend)
        .transform(_with_weekday_seasonality)
        .filter("week = 0")
        .withColumn(
            "forecast_requests", F.expr("greatest((usual + habit) * growth, 0)")
        )
        .select("date_day", "hour_of_day", "actual_requests", "forecast_requests")
        .orderBy("date_day", "hour_of_day")
    )


def _is_weekend() -> Column:
    return F.weekday("date_day") >= 5


def _with_baseline_load(hourly_counts: DataFrame) -> DataFrame:
    """Add `clipped`, the outlier-clipped count, and `usual`, its mean per day type and hour."""
    hour_window = Window.partitionBy(_is_weekend(), "hour_of_day")
    median_abs_deviation = F.median(F.expr("abs(seen - median)")).over(hour_window)
    return (
        hourly_counts.withColumn("median", F.median("seen").over(hour_window))
        .withColumn("leeway", median_abs_deviation * _OUTLIER_DEVIATIONS)
        .selectExpr(
            "*",
            "median + sign(seen - median) * least(abs(seen - median), leeway) clipped",
        )
        .withColumn("usual", F.avg("clipped").over(hour_window))
    )


def _with_weekly_trend(hourly_counts: DataFrame) -> DataFrame:
    """Add each week's `growth` factor relative to the baseline, fitted by linear regression.

    The slope is shrunk according to its standard error to avoid fitting noise.
    """
    day_type_window = Window.partitionBy(_is_weekend())
    centred_week = F.col("week") - F.avg(F.expr("IF(week < 0, week, NULL)")).over(
        day_type_window
    )
    residual = F.expr("clipped - usual")
    predictor = F.expr("usual * weeks_later")
    r2 = F.regr_r2(residual, predictor).over(day_type_window)
    relative_variance = F.try_divide(
        1 - r2, r2 * F.count(residual).over(day_type_window)
    )
    shrinkage = F.greatest(1 - _TREND_DEVIATIONS**2 * relative_variance, F.lit(0))
    slope = (
        zero_if_null(F.regr_slope(residual, predictor).over(day_type_window))
        * shrinkage
    )
    return hourly_counts.withColumn("weeks_later", centred_week).withColumn(
        "growth", 1 + slope * F.col("weeks_later")
    )


def _with_weekday_seasonality(hourly_counts: DataFrame) -> DataFrame:
    """Add `habit`, the median residual per weekday and hour, scaled by week-to-week consistency."""
    weekday_window = Window.partitionBy(F.weekday("date_day"))
    hour_window = Window.partitionBy(F.weekday("date_day"), "hour_of_day")
    median_residual = F.median("departure").over(hour_window)
    lowest = F.min("departure").over(hour_window)
    highest = F.max("departure").over(hour_window)
    recurring_residual = F.greatest(lowest, -highest, F.lit(0))
    consistency = F.try_divide(
        F.sum(F.pow("in_every_week", 2)).over(weekday_window),
        F.sum(F.pow("typical", 2)).over(weekday_window),
    )
    return (
        hourly_counts.withColumn(
            "departure", F.expr("try_divide(seen, growth) - usual")
        )
        .withColumns({"typical": median_residual, "in_every_week": recurring_residual})
        .withColumn("habit", zero_if_null(consistency * F.col("typical")))
    )


def _hourly_counts(log: DataFrame, start_hour: int, end_hour: int) -> DataFrame:
    """Count requests per epoch hour in `[start_hour, end_hour)`, filling gaps with zero."""
    time = F.col("time_since_epoch")
    hour = F.col("hour")
    counts = (
        log.filter((time >= start_hour * clock.HOUR) & (time < end_hour * clock.HOUR))
        .groupBy(clock.period(clock.HOUR).alias("hour"))
        .count()
    )
    all_hours = log.sparkSession.range(start_hour, end_hour).toDF("hour")
    return all_hours.join(counts, "hour", "left").select(
        hour,
        clock.date_from_epoch_hours(hour).alias("date_day"),
        clock.hour_of_day(hour).alias("hour_of_day"),
        zero_if_null("count").alias("actual_requests"),
    )
