"""Sketch-based approximate reports on a data folder's access log."""

from pyspark.sql import DataFrame, SparkSession

from cachetally.jobs.sketches import store_reach_sketches
from cachetally.reports import estimates
from cachetally.sources.datasets import access_log, read_full_history
from cachetally.sources.warehouse import create_scratch_warehouse


def approx_clients_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily distinct counts of clients, users and domains in bounded memory."""
    return estimates.approx_clients_by_day(access_log(spark, folder))


def approx_domain_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches of each domain's clients, and estimate its weekly reach from them."""
    sketch_table = create_scratch_warehouse(spark).table("reach_sketches")
    store_reach_sketches(read_full_history(spark, folder), sketch_table)
    return estimates.weekly_domain_reach(sketch_table.read())


def approx_heavy_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter domains (at least 0.5% of all requests) without counting every domain."""
    return estimates.approx_heavy_domains(access_log(spark, folder))


def approx_domain_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and 95th percentile of response time and reply size per domain."""
    return estimates.approx_domain_percentiles(access_log(spark, folder))
