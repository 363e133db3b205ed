r"""Import and export the log as a tab-separated relational database dump.

This is the default format of `SELECT ... INTO OUTFILE` and `LOAD DATA`: no header, no quoting, and
backslash as the escape character. A tab or line feed in a value may be written as `\t` or `\n`,
or as a backslash followed by the literal character, so a record can span multiple lines. A field
containing only `\N` is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachetally.operators import parsing
from cachetally.operators.joins import look_up
from cachetally.operators.running import with_running_aggregates
from cachetally.schema import (
    FILE_LINES_SCHEMA,
    LOG_SCHEMA,
    conform_to_schema,
    require_column_names,
)
from cachetally.scratch import materialise

# Values of the `reason` column, in addition to `parsing.WRONG_FIELD_COUNT`.
TRUNCATED_RECORD = "cut"
BAD_VALUE = "value"

# Dump encodings for nulls, unset dates and special characters.
_NULL_MARKER = r"\N"
_ZERO_DATE = "0000-00-00"
_BACKSLASH = "\\"
_ESCAPES = {
    "\t": r"\t",
    "\n": r"\n",
    "\r": r"\r",
    "\0": r"\0",
    "\b": r"\b",
    "\x1a": r"\Z",
}

# Placeholder for an escaped backslash while a record is being parsed.
_ESCAPED_BACKSLASH = r"\B"

_DATE_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"
_TIME_OF_DAY_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def write_dump(log_df: DataFrame, folder: str, compression: str = "none") -> None:
    """Write the log to a new folder, one file per task. Fails if the folder exists."""
    escapes = {_BACKSLASH: 2 * _BACKSLASH, **_ESCAPES}
    fields = [
        (
            _apply_replacements(F.col(name), escapes)
            if dtype == "string"
            else F.col(name).cast("string")
        )
        for name, dtype in conform_to_schema(log_df, LOG_SCHEMA, "the log").dtypes
    ]
    record = F.concat_ws(
        "\t", *[F.coalesce(field, F.lit(_NULL_MARKER)) for field in fields]
    )
    log_df.select(record).write.text(folder, compression, lineSep="\n")


def parse_dump(
    lines_df: DataFrame,
    columns: Sequence[str] = tuple(LOG_SCHEMA.names),
    *,
    strict: bool = True
) -> DataFrame:
    """Parse the `(file_name, line_no, line)` rows of a dump with `columns` into one row per record.

    Each row has the file name and number of the record's first line, its raw text as `line`, its
    `field_count`, the parsed log columns, and a `reason` if it is malformed. Columns outside the
    log schema are ignored.

    With `strict`, numbers must match the log line format, dates must fall in years 1000 to 9999
    and times of day must be valid. Otherwise, any value castable to its column type is accepted.

    `lines_df` is scanned more than once, so it should come from a table or `read_text_lines`.
    """
    require_column_names(columns, LOG_SCHEMA.names, "the dump")
    # Normalise escapes so every backslash precedes a letter or digit and every tab is a delimiter.
    normalised = F.regexp_replace("line", r"(?s)(\\[\\\t0bnrtNZ])|\\(.)", "$1$2")
    normalised = _apply_replacements(
        normalised, {2 * _BACKSLASH: _ESCAPED_BACKSLASH, "\\\t": _ESCAPES["\t"]}
    )
    split_df = parsing.with_columns_evaluated_once(
        _assemble_records(lines_df), fields=F.split(normalised, "\t")
    )

    positions = {name.lower(): position for position, name in enumerate(columns)}
    raw_values = {
        name: _unescape(F.get("fields", positions[name])) for name in LOG_SCHEMA.names
    }
    raw_values["date_day"] = F.nullif(raw_values["date_day"], F.lit(_ZERO_DATE))
    typed_values = {
        field.name: F.col(field.name).try_cast(field.dataType) for field in LOG_SCHEMA
    }
    typed_values |= _parse_typed_columns() if strict else {}
    has_bad_value = F.col("id").isNull()
    for name, value in typed_values.items():
        has_bad_value |= F.col(name).isNotNull() & value.isNull()
    reason = (
        F.when(F.col("is_cut"), TRUNCATED_RECORD)
        .when(F.array_size("fields") != len(columns), parsing.WRONG_FIELD_COUNT)
        .when(has_bad_value, BAD_VALUE)
    )
    return split_df.withColumns(raw_values).select(
        *FILE_LINES_SCHEMA.names,
        F.array_size("fields").alias("field_count"),
        reason.alias("reason"),
        *[value.alias(name) for name, value in typed_values.items()],
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Deduplicate lines and merge each line ending in an escaped line feed with the next one."""
    lines_df = conform_to_schema(lines_df, FILE_LINES_SCHEMA, "the dump")
    trailing_backslashes = F.length("line") - F.length(
        F.rtrim("line", F.lit(_BACKSLASH))
    )
    lines_df = lines_df.withColumn("is_cut", trailing_backslashes % 2 == 1)
    # Nearly all records are single-line and can skip the shuffle.
    flagged_df = _flag_standalone_lines(lines_df)
    merged_df = _merge_continuation_lines(
        flagged_df.filter("NOT is_alone").select(lines_df.columns)
    )
    return flagged_df.filter("is_alone").select(lines_df.columns).union(merged_df)


def _flag_standalone_lines(lines_df: DataFrame) -> DataFrame:
    """Add `is_alone`, which is true for lines known to be complete records with no duplicates.

    Each page of 64 line numbers is aggregated into two bitmasks: lines that end a record and lines
    that don't. The lookup only includes irregular pages (those with duplicates or continuations)
    and pages that may follow one.
    """
    join_key = ["file_name", "page"]
    paged_df = lines_df.withColumn("page", F.shiftright("line_no", 6))
    line_bit = F.expr("shiftleft(1L, int(line_no & 63))")
    preceding_mask = F.expr("~shiftleft(-1L, int(line_no & 63))")
    is_record_end = F.col("is_cut").eqNullSafe(False)
    page_masks_df = materialise(
        paged_df.groupBy(join_key).agg(
            F.bit_or(F.when(is_record_end, line_bit).otherwise(0)).alias("ends"),
            F.bit_or(F.when(~is_record_end, line_bit).otherwise(0)).alias("cuts"),
            F.count("*")
            .eqNullSafe(F.bit_count(F.bit_or(line_bit)))
            .alias("is_distinct"),
        )
    )
    is_regular = F.expr("is_distinct AND cuts = 0")
    after_regular_df = page_masks_df.filter(is_regular).selectExpr(
        "file_name", "page + 1 AS page", "true AS starts_record"
    )
    lookup_df = page_masks_df.join(after_regular_df, join_key, "left").filter(
        ~is_regular | F.isnull("starts_record")
    )

    # The larger of the two masked values contains the bit of the nearest preceding line.
    follows_record_end = F.col("ends").bitwiseAND(preceding_mask) > F.col(
        "cuts"
    ).bitwiseAND(preceding_mask)
    return look_up(
        paged_df, lookup_df, join_key, spread_by="line", how="left"
    ).withColumn(
        "is_alone",
        F.isnull("is_distinct")
        | (F.col("is_distinct") & is_record_end & follows_record_end),
    )


def _merge_continuation_lines(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records. `lines_df` must include the line after each `is_cut` line."""
    distinct_df = materialise(lines_df.distinct())
    aggregates = {
        "previous_line": (F.max, F.col("line_no")),
        "previous_end": (F.max, F.when(~F.col("is_cut"), F.col("line_no"))),
    }
    with_previous_df = materialise(
        with_running_aggregates(
            distinct_df,
            aggregates,
            groups=["file_name"],
            order=["line_no"],
            exclusive=True,
        )
    )
    is_single_line = F.expr("NOT is_cut AND previous_line <=> previous_end")
    merged_df = (
        with_previous_df.filter(~is_single_line)
        .groupBy("file_name", "previous_end")
        .agg(F.expr("array_sort(collect_list(struct(line_no, line, is_cut))) AS parts"))
        .selectExpr(
            "file_name",
            "parts[0].line_no",
            "array_join(parts.line, '\\n')",
            "element_at(parts, -1).is_cut",
        )
    )
    return (
        with_previous_df.filter(is_single_line)
        .select(distinct_df.columns)
        .union(merged_df)
    )


def _parse_typed_columns() -> dict[str, Column]:
    return {
        "id": parsing.parse_integer(F.col("id"), "bigint"),
        "time_since_epoch": parsing.parse_epoch_seconds(F.col("time_since_epoch")),
        "date_day": F.when(
            F.col("date_day").rlike(_DATE_PATTERN), F.col("date_day").try_cast("date")
        ),
        "date_time": F.when(
            F.col("date_time").rlike(_TIME_OF_DAY_PATTERN), F.col("date_time")
        ),
        "response_time": parsing.parse_integer(F.col("response_time"), "int"),
        "reply_size": parsing.parse_integer(F.col("reply_size"), "bigint"),
    }


def _unescape(field: Column) -> Column:
    unescape_map = {escape: character for character, escape in _ESCAPES.items()}
    unescaped = _apply_replacements(
        field, {**unescape_map, _NULL_MARKER: "N", _ESCAPED_BACKSLASH: _BACKSLASH}
    )
    return F.when(~field.contains(_BACKSLASH), field).when(
        field != _NULL_MARKER, unescaped
    )


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
