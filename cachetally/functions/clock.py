"""Date and time expressions derived from `time_since_epoch`.

All calculations use epoch seconds, so results never depend on the session or system time zone.
Every decimal(15,3) value maps to a distinct double, so these functions stay exact while running
about twice as fast as they would with decimal arithmetic.
"""

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
UTC = "UTC"

# Stored timestamps beyond this limit (year 9892) are treated as corrupt and have no date.
MAX_EPOCH_SECONDS = 250_000_000_000

# IANA time zones that the JVM supports only under another name.
_JVM_ZONE_NAMES = {"Factory": UTC, "ROC": "Asia/Taipei"}

# Files in the system zoneinfo directory that are not IANA time zones.
_EXCLUDED_ZONE_NAMES = {"localtime", "posixrules"}


@cache
def known_zones() -> dict[str, str]:
    """Return a mapping from each IANA time zone name to its Spark-compatible name."""
    return {
        name: _JVM_ZONE_NAMES.get(name, name)
        for name in available_timezones() - _EXCLUDED_ZONE_NAMES
    }


def validate_time_zone(time_zone: str) -> str:
    """Return the Spark-compatible name of an IANA zone, rejecting offsets and unknown names."""
    if time_zone != UTC and time_zone not in known_zones():
        raise ValueError(f"{time_zone!r} is not an IANA time zone")
    return _JVM_ZONE_NAMES.get(time_zone, time_zone)


def _epoch_seconds() -> Column:
    return F.col("time_since_epoch").cast("double")


def epoch_millis() -> Column:
    """Return the request timestamp as integer epoch milliseconds."""
    return F.rint(_epoch_seconds() * 1000).cast("long")


def period(bucket_seconds: int) -> Column:
    """Return the index of the request's fixed-width time bucket, counted from the epoch."""
    return F.floor(_epoch_seconds() / bucket_seconds)


def date_from_epoch_days(epoch_days: Column) -> Column:
    """Convert days since the epoch to a date."""
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_date() -> Column:
    """Return the request's UTC date, which may differ from its stored `date_day`."""
    return date_from_epoch_days(period(DAY))


def date_from_epoch_hours(epoch_hours: Column) -> Column:
    """Convert hours since the epoch to a UTC date."""
    return date_from_epoch_days(F.floor(epoch_hours / 24))


def hour_of_day(epoch_hours: Column) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(epoch_hours, F.lit(24)).cast("int")


def local_date_time_columns(
    epoch_seconds: Column, time_zone: Column | str = UTC
) -> dict[str, Column]:
    """Derive the local `date_day` and `date_time` columns from integer epoch seconds.

    `time_zone` is an IANA name, or a column containing values from `known_zones`.
    """
    local_seconds = _wall_clock_seconds(epoch_seconds, time_zone)
    second_of_day = F.pmod(local_seconds, F.lit(DAY))
    parts = [
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    ]
    hh, mm, ss = (F.lpad(part.cast("string"), 2, "0") for part in parts)
    return {
        "date_day": date_from_epoch_days(F.floor(local_seconds / DAY)),
        "date_time": F.concat(hh, F.lit(":"), mm, F.lit(":"), ss),
    }


def _wall_clock_seconds(epoch_seconds: Column, time_zone: Column | str) -> Column:
    if isinstance(time_zone, str):
        if time_zone == UTC:
            return epoch_seconds
        time_zone = validate_time_zone(time_zone)
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), time_zone)
    )
