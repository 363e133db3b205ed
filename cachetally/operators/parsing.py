"""Parse log lines into typed request records, in batch or streaming mode.

Two layouts are supported. The *command* layout is what a proxy sends to its logger: one command
character (`L` for data) followed by twelve fields. The *stock* layout is what a proxy writes to
its own log file: no command, and ten fields, two of which are slash-separated pairs.

Both parsers preserve all input rows and columns, and add `field_count`, `reason` and the parsed
values. `reason` is null for a valid line and otherwise says why it was skipped or rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachetally.functions.clock import UTC, local_date_time_columns, period
from cachetally.functions.status import is_auth_challenge
from cachetally.functions.text import extract_domain
from cachetally.schema import LOGGED_COLUMNS

DATA_COMMAND = "L"
ROTATE_COMMAND = "R"

# Values of `reason`. NOT_DATA marks a skipped line; the others mark rejected lines.
NOT_DATA = "not_data"
WRONG_FIELD_COUNT = "arity"
MISSING_SLASH = "slash"
BAD_NUMBER = "number"

# Positions of `request_status/http_status_code` and `hier_status/server_ip_addr` in a stock line.
_STOCK_PAIR_POSITIONS = (3, 8)
_STOCK_FIELD_COUNT = len(LOGGED_COLUMNS) - len(_STOCK_PAIR_POSITIONS)

# Casts alone would also accept exponents, plus signs and non-ASCII digits.
_EPOCH_PATTERN = r"\A[0-9]+(?:\.[0-9]{1,3})?\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_START_OF_YEAR_10000 = 253_402_300_800


def command() -> Column:
    """Return the first character of `line`, or an empty string for an empty line."""
    return F.substring("line", 1, 1)


def parse_command_lines(lines: DataFrame, time_zone: Column | str = UTC) -> DataFrame:
    """Parse the `line` column in the command layout, deriving dates in `time_zone`."""
    fields_df = _split_fields(lines, F.substr("line", F.lit(2)))
    values = [F.get("_fields", position) for position in range(len(LOGGED_COLUMNS))]
    reason = F.when(~F.col("line").startswith(DATA_COMMAND), NOT_DATA).when(
        F.col("field_count") != len(LOGGED_COLUMNS), WRONG_FIELD_COUNT
    )
    return _with_typed_values(fields_df, values, reason, time_zone)


def parse_stock_lines(lines: DataFrame, time_zone: Column | str = UTC) -> DataFrame:
    """Parse the `line` column in the stock layout, marking comments and blank lines as skipped."""
    values, is_missing_slash = [], F.lit(False)
    for position in range(_STOCK_FIELD_COUNT):
        field = F.get("_fields", position)
        if position in _STOCK_PAIR_POSITIONS:
            slash_position = F.instr(field, "/")
            values += [
                F.left(field, slash_position - 1),
                F.substr(field, slash_position + 1),
            ]
            is_missing_slash |= slash_position == 0
        else:
            values.append(field)
    reason = (
        F.when((F.col("field_count") == 0) | F.col("line").startswith("#"), NOT_DATA)
        .when(F.col("field_count") != _STOCK_FIELD_COUNT, WRONG_FIELD_COUNT)
        .when(is_missing_slash, MISSING_SLASH)
    )
    return _with_typed_values(
        _split_fields(lines, F.col("line")), values, reason, time_zone
    )


PARSERS_BY_LAYOUT = {"command": parse_command_lines, "stock": parse_stock_lines}


def is_valid() -> Column:
    """Return a predicate matching lines that parsed as valid requests."""
    return F.col("reason").isNull()


def is_rejected() -> Column:
    """Return a predicate matching data lines that failed validation."""
    return F.col("reason") != NOT_DATA


def is_skipped() -> Column:
    """Return a predicate matching non-data lines."""
    return F.col("reason") == NOT_DATA


def mark_auth_challenges_skipped(
    parsed: DataFrame, condition: Column | bool = True
) -> DataFrame:
    """Mark authentication challenges as skipped so that they are never written to the log."""
    if condition is False:
        return parsed
    is_challenge = F.lit(condition) & is_valid() & is_auth_challenge()
    return parsed.withColumn(
        "reason", F.when(is_challenge, NOT_DATA).otherwise(F.col("reason"))
    )


def clear_line_unless_rejected(parsed: DataFrame) -> DataFrame:
    """Set `line` to null except in rejected rows, which halves the size of the cached data."""
    return parsed.withColumn("line", F.when(is_rejected(), F.col("line")))


def select_valid_requests(parsed: DataFrame) -> DataFrame:
    """Return the valid requests, without the raw line and parsing metadata."""
    return parsed.filter(is_valid()).drop("line", "field_count", "reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their input columns, `field_count` and `reason`."""
    return parsed.filter(is_rejected()).drop(*LOGGED_COLUMNS, "date_day", "date_time")


def _split_fields(lines: DataFrame, text: Column) -> DataFrame:
    # In Java, \s matches only ASCII whitespace, so a non-breaking space is not a delimiter.
    fields = F.array_remove(F.split(text, r"\s+"), "")
    return with_columns_evaluated_once(lines, _fields=fields).withColumn(
        "field_count", F.array_size("_fields")
    )


def _with_typed_values(
    fields_df: DataFrame, values: list[Column], reason: Column, time_zone: Column | str
) -> DataFrame:
    raw_columns = dict(zip(LOGGED_COLUMNS, values, strict=True))
    parsed = with_columns_evaluated_once(
        fields_df,
        _time=parse_epoch_seconds(raw_columns["time_since_epoch"]),
        response_time=parse_integer(raw_columns.pop("response_time"), "int"),
        reply_size=parse_integer(raw_columns.pop("reply_size"), "bigint"),
    )
    epoch_seconds = F.col("_time")
    has_bad_number = (
        epoch_seconds.isNull()
        | F.col("response_time").isNull()
        | F.col("reply_size").isNull()
    )
    typed_columns = {
        **raw_columns,
        "time_since_epoch": epoch_seconds,
        "request_url": extract_domain(raw_columns["request_url"]),
        "reason": reason.when(has_bad_number, BAD_NUMBER),
    }
    return (
        parsed.withColumns(typed_columns)
        .withColumns(local_date_time_columns(period(1), time_zone))
        .drop("_fields", "_time")
    )


def parse_epoch_seconds(text: Column) -> Column:
    """Parse `text` as epoch seconds, returning null if it is malformed or after the year 9999."""
    seconds = text.try_cast("decimal(15,3)")
    # Values of up to eleven digits are always in range, so nearly every line avoids a second cast.
    is_short = F.octet_length(F.substring_index(text, ".", 1)) <= 11
    return F.when(
        text.rlike(_EPOCH_PATTERN) & (is_short | (seconds < _START_OF_YEAR_10000)),
        seconds,
    )


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse `text` as an integer, returning null if it is malformed or overflows `sql_type`."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so that each is evaluated once.

    With a plain projection, predicate pushdown would inline each expression into every filter
    that uses it, splitting each line about six times.
    """
    record = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(record)))
