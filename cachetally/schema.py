"""Schemas for the tables that the library reads and writes, and required-column validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per request. `request_url` holds only the domain, and `id` increases in arrival order.
LOG_SCHEMA = _schema(
    id=LongType(),
    time_since_epoch=DecimalType(15, 3),
    date_day=DateType(),
    date_time=StringType(),
    response_time=IntegerType(),
    client_src_ip_addr=StringType(),
    request_status=StringType(),
    http_status_code=StringType(),
    reply_size=LongType(),
    request_method=StringType(),
    request_url=StringType(),
    username=StringType(),
    hier_status=StringType(),
    server_ip_addr=StringType(),
    mime_type=StringType(),
)

# The request attributes: every log column except the surrogate key.
REQUEST_COLUMNS = [name for name in LOG_SCHEMA.names if name != "id"]

# The twelve fields that a proxy logs, in the order they appear in a line.
LOGGED_COLUMNS = [
    name for name in REQUEST_COLUMNS if name not in ("date_day", "date_time")
]

# The two columns that can identify a client.
ADDRESS_COLUMN = "client_src_ip_addr"
USER_COLUMN = "username"

# Each row aggregates `n` requests with a total reply size of `bytes`.
SUMMARY_SCHEMA = _schema(
    date_day=DateType(),
    client_src_ip_addr=StringType(),
    username=StringType(),
    request_url=StringType(),
    request_status=StringType(),
    n=LongType(),
    bytes=LongType(),
)
SUMMARY_KEY = [name for name in SUMMARY_SCHEMA.names if name not in ("n", "bytes")]

# Daily totals for each proxy between consecutive rotate commands.
ROTATIONS_SCHEMA = _schema(
    proxy=StringType(),
    rotation_id=LongType(),
    date_day=DateType(),
    total_requests=LongType(),
    total_traffic=LongType(),
    hit_requests=LongType(),
    hit_traffic=LongType(),
)

# Raw lines sent by the proxies. `line_id` gives the arrival order.
FEED_LINES_SCHEMA = _schema(line_id=LongType(), proxy=StringType(), line=StringType())

# Raw lines read from log files.
FILE_LINES_SCHEMA = _schema(
    file_name=StringType(), line_no=LongType(), line=StringType()
)

# Provenance columns, which a log table stores in addition to those of `LOG_SCHEMA`.
FEED_ORIGIN_SCHEMA = FEED_LINES_SCHEMA[:-1]
FILE_ORIGIN_SCHEMA = FILE_LINES_SCHEMA[:-1]

PROXY_SETTINGS_SCHEMA = _schema(
    proxy=StringType(),
    table_name=StringType(),
    time_zone=StringType(),
    skip_auth_challenges=BooleanType(),
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns that a job requires."""


def require_columns(
    df: DataFrame, required: Iterable[str], table_label: str
) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` listing all missing columns."""
    require_column_names(df.columns, required, table_label)
    return df


def require_column_names(
    columns: Iterable[str], required: Iterable[str], table_label: str
) -> None:
    """Like `require_columns`, but validate a list of column names."""
    present = {name.lower() for name in columns}
    if missing := [name for name in required if name.lower() not in present]:
        raise MissingColumnsError(
            f"{table_label} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, table_label: str) -> DataFrame:
    """Select and cast the columns of `schema`. Raise `MissingColumnsError` if any are missing."""
    return require_columns(df, schema.names, table_label).selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
    )
