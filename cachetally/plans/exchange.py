"""Import and export logs as relational database dumps, and pseudonymise them for analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachetally.functions.measures import zero_if_null
from cachetally.jobs import pseudonyms
from cachetally.jobs.dump_import import import_dump
from cachetally.jobs.log_table import DEFAULT_LOG_TABLE, get_quarantine_table
from cachetally.jobs.rotation import DEFAULT_SUMMARY_TABLE
from cachetally.schema import (
    ADDRESS_COLUMN,
    FILE_ORIGIN_SCHEMA,
    LOG_SCHEMA,
    USER_COLUMN,
)
from cachetally.scratch import new_scratch_path
from cachetally.sources.datasets import access_log, daily_summary, dump_lines
from cachetally.sources.dumps import write_dump
from cachetally.sources.text_files import read_text_lines
from cachetally.sources.warehouse import create_scratch_warehouse

# For test runs only: anyone who knows the secret can run a dictionary attack on the pseudonyms.
EXAMPLE_SECRET = "example-secret"


def import_database_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Import another site's dump, and return each record's stored values or rejection reason."""
    log_table = create_scratch_warehouse(spark).table(DEFAULT_LOG_TABLE)
    import_dump(dump_lines(spark, folder), log_table)
    records = log_table.read().unionByName(
        get_quarantine_table(log_table).read(), allowMissingColumns=True
    )
    return records.select(*FILE_ORIGIN_SCHEMA.names, "reason", *LOG_SCHEMA.names)


_FIELDS = ", ".join(
    f"f[{position}] AS {name}" for position, name in enumerate(LOG_SCHEMA.names, 1)
)
_STORED_VALUES = ", ".join(
    f"if(reason IS NULL, try_cast({field.name} AS {field.dataType.simpleString()}), NULL) AS {field.name}"
    for field in LOG_SCHEMA
)
_IS_MALFORMED = " OR ".join(
    f"{value} IS NOT NULL"
    f" AND (NOT regexp_full_match({value}, '{pattern}') OR try_cast({value} AS {sql_type}) IS NULL)"
    for value, pattern, sql_type in [
        ("id", r"-?\d+", "BIGINT"),
        ("time_since_epoch", r"\d+(\.\d{1,3})?", "DECIMAL(15, 3)"),
        ("nullif(date_day, '0000-00-00')", r"[1-9]\d{3}-\d\d-\d\d", "DATE"),
        ("date_time", r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "VARCHAR"),
        ("response_time", r"-?\d+", "INTEGER"),
        ("reply_size", r"-?\d+", "BIGINT"),
    ]
)
IMPORT_DATABASE_DUMP_SQL = rf"""
    WITH lines AS (
        SELECT DISTINCT *, len(regexp_extract(line, '\\*$')) % 2 = 1 AS goes_on FROM dump_lines),
    records AS (
        SELECT file_name, min(line_no) AS line_no, arg_max(goes_on, line_no) AS cut,
            string_agg(line, chr(10) ORDER BY line_no) AS text
        FROM (
            SELECT *, count(*) FILTER (NOT goes_on) OVER (
                PARTITION BY file_name ORDER BY line_no DESC) AS record
            FROM lines)
        GROUP BY file_name, record),
    split AS (
        SELECT *, [
            if(field = '\N', NULL, array_to_string([
                CASE part WHEN '\0' THEN chr(0) WHEN '\b' THEN chr(8) WHEN '\n' THEN chr(10)
                    WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9) WHEN '\Z' THEN chr(26)
                    ELSE part[-1] END
                FOR part IN regexp_extract_all(field, '(?s)\\?.')], ''))
            FOR field IN regexp_extract_all(text || chr(9), '(?s)((?:\\.|[^\\\t])*)\t', 1)] AS f
        FROM records),
    judged AS (
        SELECT *, CASE WHEN cut THEN 'cut' WHEN len(f) <> 15 THEN 'arity'
            WHEN id IS NULL OR try_cast(time_since_epoch AS DECIMAL(15, 3)) >= 253402300800
                OR {_IS_MALFORMED} THEN 'value' END AS fault
        FROM (SELECT *, {_FIELDS} FROM split))
    SELECT file_name, line_no, reason, {_STORED_VALUES}
    FROM (
        SELECT *, coalesce(fault, if(row_number() OVER (
            PARTITION BY fault, try_cast(id AS BIGINT) ORDER BY file_name, line_no
        ) > 1, 'duplicate', NULL)) AS reason
        FROM judged)
"""


def dump_and_restore_log(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the log through a database dump, preserving all values, even malformed ones."""
    dump_path = new_scratch_path(spark)
    log_table = create_scratch_warehouse(spark).table(DEFAULT_LOG_TABLE)
    write_dump(access_log(spark, folder), dump_path)
    import_dump(read_text_lines(spark, dump_path), log_table, strict=False)
    return log_table.read().select(LOG_SCHEMA.names)


DUMP_AND_RESTORE_LOG_SQL = "FROM access_log"


def pseudonymise_history(
    spark: SparkSession, folder: str, secret: str = EXAMPLE_SECRET
) -> DataFrame:
    """Pseudonymise copies of the log and summary, and aggregate both by day, client and domain."""
    warehouse = create_scratch_warehouse(spark)
    log_table = warehouse.table(DEFAULT_LOG_TABLE)
    summary_table = warehouse.table(DEFAULT_SUMMARY_TABLE)
    source_dfs = access_log(spark, folder), daily_summary(spark, folder)
    pseudonyms.pseudonymise_history(*source_dfs, secret, log_table, summary_table)
    return (
        log_table.read()
        .unionByName(summary_table.read(), allowMissingColumns=True)
        .groupBy("date_day", ADDRESS_COLUMN, USER_COLUMN, "request_url")
        .agg(
            F.count("id").alias("detail_requests"),
            zero_if_null(F.sum("n")).alias("summary_requests"),
            zero_if_null(F.sum(F.coalesce("reply_size", "bytes"))).alias(
                "total_traffic"
            ),
        )
    )


def _pseudonym_sql(column: str) -> str:
    key = EXAMPLE_SECRET.encode().ljust(64, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in key).hex() for pad in (0x36, 0x5C)
    )
    digest = f"sha256(unhex('{outer_key}' || sha256(unhex('{inner_key}') || encode({column}))))"
    return f"if({column} IN ('-', ''), {column}, {digest}[:32]) AS {column}"


PSEUDONYMISE_HISTORY_SQL = f"""
    SELECT date_day, {_pseudonym_sql(ADDRESS_COLUMN)}, {_pseudonym_sql(USER_COLUMN)},
        string_split(request_url, '@')[-1] AS request_url,
        count(id) AS detail_requests, coalesce(sum(n), 0)::BIGINT AS summary_requests,
        (coalesce(sum(reply_size), 0) + coalesce(sum(bytes), 0))::BIGINT AS total_traffic
    FROM (FROM access_log UNION ALL BY NAME FROM daily_summary) GROUP BY 1, 2, 3, 4
"""
