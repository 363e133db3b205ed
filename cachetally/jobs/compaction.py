"""Compact the small files that live ingestion writes to a log table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachetally.jobs.log_table import open_log
from cachetally.operators.joins import null_safe_join
from cachetally.sources.days import Day, day_partition_filter
from cachetally.sources.upserts import replace_days
from cachetally.sources.warehouse import Table

TARGET_FILE_BYTES = 256 * 1024**2


def compact(log: Table, file_bytes: int = TARGET_FILE_BYTES) -> list[Day]:
    """Rewrite closed, multi-file day partitions that have changed since their last compaction.

    Returns the compacted days. Output files are about `file_bytes` in size, a partition's file
    count never increases, and the data is unchanged. The latest and null-date partitions are
    still open and are skipped. Safe to run alongside a live logger: the lease serialises writes.
    """
    log.require_stored_by_day()
    with log.lease():
        compacted_marks = open_log(log).notes.get("compacted", {})
        candidate_files = log.files().filter(
            _is_closed_day(log)
            & day_partition_filter(log.days_changed_since(compacted_marks))
        )
        target_file_counts = dict(
            candidate_files.groupBy("date_day")
            .agg(
                F.count("*").alias("now"),
                F.ceil(F.sum("length") / file_bytes).alias("needed"),
            )
            .filter("now > 1")
            .selectExpr("string(date_day)", "least(now, needed)")
            .collect()
        )
        if target_file_counts:
            replace_days(
                log,
                log.read().filter(day_partition_filter(target_file_counts)),
                sort_by=["id"],
                files=target_file_counts,
            )
            log.notes.update(
                compacted=compacted_marks | log.file_marks(target_file_counts)
            )
    return sorted(target_file_counts)


def get_daily_storage_stats(log: Table) -> DataFrame:
    """Return each day's closed flag, request count, traffic, id range and file count."""
    aggregations = [
        F.count("*").alias("total_requests"),
        F.sum("reply_size").alias("total_traffic"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    ]
    row_stats = (
        log.read()
        .groupBy("date_day")
        .agg(_is_closed_day(log).alias("closed"), *aggregations)
    )
    file_counts = log.files().groupBy("date_day").agg(F.count("*").alias("files"))
    return null_safe_join(row_stats, file_counts, ["date_day"])


def _is_closed_day(log: Table) -> Column:
    latest = log.days()[-1:]
    return ~day_partition_filter([None, *latest])
