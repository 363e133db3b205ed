"""Parquet readers: stream new files from a folder, or load a data folder's `<name>.parquet` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cachetally import schema
from cachetally.operators.rollup import union_log_and_summary
from cachetally.sources.text_files import UNLIMITED_FILE_AGE


def stream_parquet(
    spark: SparkSession, folder: str, table_schema: StructType
) -> DataFrame:
    """Stream Parquet files as they arrive in `folder`, which may be a glob pattern."""
    # Spark returns the `date_day` partition column last, but a stream started on an empty folder
    # expects it in its declared position. Declare it last so that the two match.
    read_schema = StructType(
        sorted(table_schema, key=lambda field: field.name == "date_day")
    )
    reader = spark.readStream.schema(read_schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    return reader.parquet(folder).select(table_schema.names)


def _read_dataset(
    spark: SparkSession, folder: str, name: str, table_schema: StructType
) -> DataFrame:
    # Reading with an explicit schema would fill a missing column with nulls instead of failing.
    path = f"{folder}/{name}.parquet"
    return schema.conform_to_schema(spark.read.parquet(path), table_schema, path)


def access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored access log."""
    return _read_dataset(spark, folder, "access_log", schema.LOG_SCHEMA)


def legacy_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the legacy log, which still contains full URLs."""
    return _read_dataset(spark, folder, "legacy_log", schema.LOG_SCHEMA)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily summary of rows purged by earlier rotations."""
    return _read_dataset(spark, folder, "daily_summary", schema.SUMMARY_SCHEMA)


def stored_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Read the roll-up that is expected to reconcile exactly with the stored log."""
    return _read_dataset(spark, folder, "stored_rollup", schema.SUMMARY_SCHEMA)


def read_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the union of the stored log and the summary of its purged rows."""
    return union_log_and_summary(
        access_log(spark, folder), daily_summary(spark, folder)
    )


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw command-format lines sent by the proxies."""
    return _read_dataset(spark, folder, "raw_lines", schema.FEED_LINES_SCHEMA)


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the native-format lines from the proxies' own log files."""
    return _read_dataset(spark, folder, "archive_lines", schema.FILE_LINES_SCHEMA)


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of a database dump of another site's log table."""
    return _read_dataset(spark, folder, "dump_lines", schema.FILE_LINES_SCHEMA)


def proxy_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Read each proxy's target table, time zone and authentication challenge filter."""
    return _read_dataset(spark, folder, "proxy_settings", schema.PROXY_SETTINGS_SCHEMA)
