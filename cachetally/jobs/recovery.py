"""Reprocess quarantined lines that can be repaired unambiguously."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cachetally.functions.clock import UTC
from cachetally.jobs.log_table import LogWriter, get_quarantine_table
from cachetally.operators import parsing
from cachetally.operators.slices import repartition_into_slices
from cachetally.schema import FEED_ORIGIN_SCHEMA
from cachetally.scratch import cached
from cachetally.sources.warehouse import Table

# Regexes matching whole command lines, mapped to their replacements. Lines that are truncated or
# have whitespace in the URL or username are ambiguous and are not repaired.
_REPAIRS = {
    # The proxy was configured with the stock log format, which joins two field pairs with slashes.
    r"\A(L\s*(?:\S++\s++){3}[^\s/]+)/((?:\S++\s++){5}[^\s/]+)/(\S++\s++\S++\s*)\z": "$1 $2 $3",
    # The media type has whitespace before a parameter, as in `text/html; charset=utf-8`.
    r"\A(L\s*(?:\S++\s++){11}\S+;)\s+([^\s=]+=\S++\s*)\z": "$1$2",
}


def repair_lines(lines: DataFrame) -> DataFrame:
    """Fix known formatting errors in the `line` column, leaving other lines unchanged."""
    line = F.col("line")
    for pattern, replacement in _REPAIRS.items():
        line = F.regexp_replace(line, pattern, replacement)
    return lines.withColumn("line", line)


def recover_rejected(
    log: Table, time_zone: str = UTC, origin_schema: StructType = FEED_ORIGIN_SCHEMA
) -> int:
    """Append repairable quarantined lines to the log and return the number appended.

    `origin_schema` selects either feed lines or file lines. The originals remain in quarantine
    unchanged, and reruns do not append them again, even after rotation has purged their day.
    A line for an already rotated day is handled like any other late-arriving line.
    """
    writer = LogWriter(log, origin_schema, time_zone)
    quarantine_table = get_quarantine_table(log)
    if not quarantine_table.exists():
        return 0
    field_count_rejects = (
        quarantine_table.extend(origin_schema)
        .read()
        .filter(F.col("reason") == parsing.WRONG_FIELD_COUNT)
    )
    lines = field_count_rejects.select(*origin_schema.names, "line").dropna()
    parsed = parsing.parse_command_lines(
        repair_lines(repartition_into_slices(lines, origin_schema.names)), time_zone
    )
    with cached(parsing.select_valid_requests(parsed)) as recovered, writer.turn():
        _, count = writer.append(writer.unseen(recovered))
    return count
