"""Scoring, forecasting and clustering models trained on a data folder's access log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cachetally.models import behaviour, blocklist, forecast, hit_prediction
from cachetally.sources.datasets import access_log, read_full_history

# Training cutoff: models train on earlier days and predict from this day onward.
FIRST_PREDICTED_DAY = date(2024, 3, 25)


def blocklist_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Score allowed domains by their association with blocked domains through shared clients."""
    return blocklist.blocklist_candidates(access_log(spark, folder))


def predict_cache_hits(
    spark: SparkSession, folder: str, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict each request's hit probability from `first_day` onward, training on earlier days."""
    return hit_prediction.predict_cache_hits(access_log(spark, folder), first_day)


def forecast_hourly_requests(
    spark: SparkSession, folder: str, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return forecast and actual hourly request counts for the week starting on `first_day`."""
    return forecast.forecast_hourly_requests(access_log(spark, folder), first_day)


def cluster_client_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Group client IPs into four usage clusters to separate office, automated and blocked ones."""
    return behaviour.cluster_clients(access_log(spark, folder))


def unusual_client_days(spark: SparkSession, folder: str) -> DataFrame:
    """Detect daily anomalies against each client IP's baseline, which may indicate a compromise."""
    return behaviour.unusual_client_days(read_full_history(spark, folder))
