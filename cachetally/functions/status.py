"""Expressions that classify requests. Status matching is exact, and null never matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that proxies log for an unknown user, server or media type.
UNKNOWN = "-"


def is_hit() -> Column:
    """Match cache hits, such as TCP_HIT or TCP_MEM_HIT, but not TCP_HIT_ABORTED."""
    return F.col("request_status").endswith("HIT")


def is_miss() -> Column:
    """Match cache misses."""
    return F.col("request_status").endswith("MISS")


def is_denied() -> Column:
    """Match requests denied by the proxy."""
    return F.col("request_status") == "TCP_DENIED"


def is_saved() -> Column:
    """Match requests that needed no upstream fetch: cache hits and denied requests."""
    return is_hit() | is_denied()


def is_auth_challenge() -> Column:
    """Match proxy authentication challenges. Never null, so it is safe to negate."""
    return (is_denied() & (F.col("http_status_code") == "407")).eqNullSafe(True)


def is_blocked() -> Column:
    """Match requests blocked by an access rule."""
    return is_denied() & (F.col("http_status_code") == "403")


def is_server_error() -> Column:
    """Match responses with a 5xx status. Never null, so it is safe to negate."""
    return F.col("http_status_code").rlike(r"\A5[0-9]{2}\z").eqNullSafe(True)


def is_anonymous() -> Column:
    """Match requests logged with the `UNKNOWN` username placeholder."""
    return F.col("username") == UNKNOWN


def is_signed_in() -> Column:
    """Match requests with a known, non-empty username."""
    return ~F.col("username").isin(UNKNOWN, "")


def outcome() -> Column:
    """Classify each request as 'hit', 'miss', 'denied' or 'other'."""
    return (
        F.when(is_hit(), "hit")
        .when(is_miss(), "miss")
        .when(is_denied(), "denied")
        .otherwise("other")
    )
