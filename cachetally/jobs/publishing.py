"""Materialise reports as tables so that dashboards and SQL users don't have to scan the log."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.jobs.ingest import ingest_lines
from cachetally.operators.rollup import union_log_and_summary, with_weights
from cachetally.reports import standard
from cachetally.schema import LOG_SCHEMA, conform_to_schema
from cachetally.scratch import materialise, stored
from cachetally.session import run_concurrently
from cachetally.sources.warehouse import Table, Warehouse


def publish(report: DataFrame, table: Table) -> Table:
    """Overwrite `table` with `report` and register a temporary view under its unqualified name."""
    with table.lease():
        table.ensure(report.schema).overwrite(report)
    table.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW `{table.name}` AS TABLE {table.full_name}"
    )
    return table


def publish_standard_reports(
    log: DataFrame,
    warehouse: Warehouse,
    *,
    summary: DataFrame | None = None,
    busy_requests: int = standard.BUSY_REQUESTS_THRESHOLD,
    busy_bytes: int = standard.BUSY_BYTES_THRESHOLD,
) -> list[Table]:
    """Publish all 27 standard reports. With `summary`, they also cover the purged rows.

    One pass reduces the log to small summaries by day, address, user and domain, and 26 reports
    are computed from those. All stop at the id that was last when the job began, so they agree
    with each other even if rows arrive meanwhile.
    """
    spark = warehouse.spark
    log = conform_to_schema(log, LOG_SCHEMA, "the log")
    latest_queries = materialise(standard.last_queries(log))
    snapshot = log.filter(
        F.col("id") <= F.lit(latest_queries.agg(F.max("id")).first()[0])
    )
    if summary is not None:
        snapshot = union_log_and_summary(snapshot, summary)

    builders_by_grain = standard.reports_by_grain(busy_requests, busy_bytes)
    aggregates = aggregate_by_grain(snapshot, builders_by_grain)
    reports = {"last_100_queries": latest_queries}
    for grain, builders in builders_by_grain.items():
        reports |= {
            name: build_report(aggregates[grain])
            for name, build_report in builders.items()
        }
    tables = [warehouse.table(name) for name in reports]
    run_concurrently(spark, lambda table: publish(reports[table.name], table), tables)
    return tables


def aggregate_by_grain(
    df: DataFrame, grains: Collection[tuple[str, ...]]
) -> dict[tuple[str, ...], DataFrame]:
    """Aggregate `df` to each grain in a single scan, using grouping sets."""
    columns = sorted({name for grain in grains for name in grain})
    totals = with_weights(df).groupingSets(list(grains), *columns)
    totals = totals.agg(
        F.grouping_id().alias("grain"),
        F.sum("n").alias("n"),
        F.sum("bytes").alias("bytes"),
    )
    totals = stored(totals.sortWithinPartitions("grain"))

    def compute_grouping_id(grain: tuple[str, ...]) -> int:
        return sum(
            2**bit for bit, name in enumerate(reversed(columns)) if name not in grain
        )

    return {
        grain: totals.filter(F.col("grain") == compute_grouping_id(grain)).select(
            *grain, "n", "bytes"
        )
        for grain in grains
    }


def count_report_rows(tables: list[Table]) -> DataFrame:
    """Return the `report` name and `row_count` of each published table."""
    report_names = F.explode(F.lit([table.name for table in tables])).alias("report")
    zero_counts = tables[0].spark.range(1).select(report_names, F.lit(0).alias("n"))
    report_rows = [table.read().select(F.lit(table.name), F.lit(1)) for table in tables]
    return (
        reduce(DataFrame.union, report_rows, zero_counts)
        .groupBy("report")
        .agg(F.sum("n").alias("row_count"))
    )


def ingest_and_report(
    lines: DataFrame, log: Table, report: Table, **load_options
) -> Table:
    """Load `lines` with `ingest_lines`, then publish the daily report for the full log."""
    ingest_lines(lines, log, **load_options)
    return publish(standard.daily_report(log.read()), report)
