"""Builders for small test inputs. All requests, users and addresses in the tests are synthetic."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cachetally.schema import FEED_LINES_SCHEMA, FILE_LINES_SCHEMA, LOG_SCHEMA

SECONDS_PER_DAY = 86400

# 2024-03-01 00:00:00 UTC, the start of `march(1)`.
START_EPOCH = 1_709_251_200

_REQUEST_DEFAULTS = {
    "response_time": 42,
    "client_src_ip_addr": "10.0.0.1",
    "request_status": "TCP_MISS",
    "http_status_code": "200",
    "reply_size": 100,
    "request_method": "GET",
    "request_url": "a.example",
    "username": "ann",
    "hier_status": "DIRECT",
    "server_ip_addr": "192.0.2.1",
    "mime_type": "text/html",
}


def march(day: int) -> date:
    return date(2024, 3, day)


def request(id: int, time: float | None = START_EPOCH, **values) -> dict:
    """Build a log row with defaults for omitted fields, deriving its date from `time` in UTC."""
    row = {
        "id": id,
        "time_since_epoch": None if time is None else Decimal(f"{time:.3f}"),
    }
    if time is not None and "date_day" not in values:
        event_time = datetime.fromtimestamp(time, timezone.utc)
        row |= {"date_day": event_time.date(), "date_time": f"{event_time:%H:%M:%S}"}
    return row | _REQUEST_DEFAULTS | values


def line(time: object = START_EPOCH, **values) -> str:
    """Build a data line in the command layout. Its defaults correspond to those of `request`."""
    fields = _REQUEST_DEFAULTS | {"request_url": "http://a.example/"} | values
    return "L" + " ".join(map(str, [time, *fields.values()]))


def build_stock_line(time: object = START_EPOCH, **values) -> str:
    """Like `line`, but in the stock layout."""
    fields = line(time, **values)[1:].split(" ")
    return " ".join(
        [
            *fields[:3],
            f"{fields[3]}/{fields[4]}",
            *fields[5:9],
            f"{fields[9]}/{fields[10]}",
            *fields[11:],
        ]
    )


def create_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: list[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a JVM-backed DataFrame, so that evaluating it doesn't start Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def create_log_df(spark: SparkSession, *requests: dict) -> DataFrame:
    return frame(spark, list(requests), LOG_SCHEMA)


def build_feed_rows(*lines: str, first_id: int = 1, proxy: str = "north") -> list[dict]:
    return [
        {"line_id": n, "proxy": proxy, "line": text}
        for n, text in enumerate(lines, first_id)
    ]


def create_feed_df(spark: SparkSession, *lines: str, **feed_options) -> DataFrame:
    return frame(spark, build_feed_rows(*lines, **feed_options), FEED_LINES_SCHEMA)


def create_file_lines_df(spark: SparkSession, file_name: str, *lines: str) -> DataFrame:
    return frame(
        spark,
        [(file_name, n, text) for n, text in enumerate(lines, 1)],
        FILE_LINES_SCHEMA,
    )
