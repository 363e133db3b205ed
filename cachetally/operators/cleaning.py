"""Row-level log transformations. None of them requires a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.functions.clock import (
    MAX_EPOCH_SECONDS,
    local_date_time_columns,
    period,
)
from cachetally.functions.status import is_auth_challenge
from cachetally.functions.text import extract_domain


def drop_auth_challenges(log: DataFrame) -> DataFrame:
    """Remove the denied-407 rows that every authentication handshake adds to the log."""
    return log.filter(~is_auth_challenge())


def reduce_urls_to_domains(log: DataFrame) -> DataFrame:
    """Replace full URLs with their domains. Not idempotent: a bare domain becomes null."""
    return log.withColumn("request_url", extract_domain("request_url"))


def recompute_dates(log: DataFrame, time_zone: str) -> DataFrame:
    """Recompute `date_day` and `date_time` in `time_zone`, and add a `day_changed` flag."""
    epoch_seconds = F.when(
        F.col("time_since_epoch").between(0, MAX_EPOCH_SECONDS), period(1)
    )
    local_columns = local_date_time_columns(epoch_seconds, time_zone)
    day_changed = ~local_columns["date_day"].eqNullSafe(F.col("date_day"))
    return log.withColumns({**local_columns, "day_changed": day_changed})


def with_case_insensitive_collation(df: DataFrame) -> DataFrame:
    """Make all string columns compare, group and sort case-insensitively, as many databases do.

    Intended for the standard reports, which then show one case variant of each value. Other
    reports partition their data by hashes of the exact strings.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.collate(name, "UTF8_LCASE") for name in string_columns}
    )
