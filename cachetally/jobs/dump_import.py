"""Import a relational log table from a database dump, preserving its ids and values."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.jobs.ingest import LoadReport
from cachetally.jobs.log_table import (
    read_log_with_purged_lines,
    last_id,
    open_log,
    quarantine,
    get_quarantine_table,
)
from cachetally.operators.joins import look_up
from cachetally.operators.parsing import is_valid, clear_line_unless_rejected
from cachetally.schema import FILE_ORIGIN_SCHEMA, LOG_SCHEMA
from cachetally.scratch import materialise, stored
from cachetally.sources.dumps import parse_dump
from cachetally.sources.ranges import build_bounds_filter
from cachetally.sources.warehouse import Table

logger = logging.getLogger(__name__)

# Rejection `reason` for a record whose id is already used by another record.
DUPLICATE = "duplicate"


def import_dump(
    lines: DataFrame,
    log: Table,
    columns: Sequence[str] = tuple(LOG_SCHEMA.names),
    column_mapping: Mapping[str, str] | None = None,
    *,
    strict: bool = True,
) -> LoadReport:
    """Import a dump's records into `log` and quarantine the invalid ones.

    `columns` lists the dump's fields, and `column_mapping` maps them to log columns. If a column
    is still missing after mapping, nothing is written. On an id conflict, the record already in
    the log is kept, or else the first by file name and line number. The import is idempotent, and
    lines logged afterwards get higher ids. See `parse_dump` for `strict`.
    """
    mapped_columns = [(column_mapping or {}).get(name, name) for name in columns]
    parsed = parse_dump(lines, mapped_columns, strict=strict)
    records = stored(clear_line_unless_rejected(parsed))
    with log.lease():
        open_log(log, extra=FILE_ORIGIN_SCHEMA)
        if log.notes.get("rotating"):
            raise RuntimeError(
                f"a rotation of {log.full_name} is unfinished; run it again first"
            )
        flagged_records = _flag_duplicate_ids(records, log)
        is_new = is_valid() & ~F.col("is_stored")
        counts = [
            F.count_if(is_new),
            F.count_if(is_valid() & ~is_new),
            F.count("reason"),
        ]
        report = LoadReport(*flagged_records.agg(*counts).first(), skipped=0)
        quarantine(
            get_quarantine_table(log),
            _get_rejected_records(flagged_records, parsed),
            FILE_ORIGIN_SCHEMA.names,
        )
        log.append(flagged_records.filter(is_new), sort_by=["id"])
        last_id(log)
    logger.info("%s: %s", log.full_name, report)
    return report


def _get_rejected_records(flagged_records: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return the records to quarantine, restoring the raw text of duplicates from `parsed`."""
    join_keys = [*FILE_ORIGIN_SCHEMA.names, "id"]
    columns = [*join_keys, "line", "field_count", "reason"]
    is_duplicate = F.col("reason") == DUPLICATE
    duplicate_keys = flagged_records.filter(is_duplicate).select(join_keys).distinct()
    matched_records = look_up(
        parsed.select(columns),
        duplicate_keys,
        join_keys,
        spread_by="line_no",
        how="semi",
    )
    duplicates = (
        materialise(matched_records)
        .filter(is_valid())
        .withColumn("reason", F.lit(DUPLICATE))
    )
    return flagged_records.filter(~is_duplicate).select(columns).union(duplicates)


def _flag_duplicate_ids(records: DataFrame, log: Table) -> DataFrame:
    """Flag records that reuse another record's id as duplicates, and add an `is_stored` column."""
    valid_records = records.filter(is_valid())
    existing_records = read_log_with_purged_lines(log).filter(
        build_bounds_filter(valid_records, ["id"])
    )
    id_conflicts = (
        existing_records.selectExpr("id", "false AS is_new", *FILE_ORIGIN_SCHEMA.names)
        .union(valid_records.selectExpr("id", "true", *FILE_ORIGIN_SCHEMA.names))
        .groupBy("id")
        .agg(
            F.expr("min(struct(is_new, file_name, line_no)) AS owner"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .select("id", "owner.*")
        .toDF("id", "is_new", "owner_file", "owner_line")
    )
    is_owner = F.expr(
        "is_new IS NULL OR (owner_file <=> file_name AND owner_line <=> line_no)"
    )
    return look_up(
        records, id_conflicts, ["id"], spread_by="line_no", how="left"
    ).withColumns(
        {
            "reason": F.coalesce("reason", F.when(~is_owner, DUPLICATE)),
            "is_stored": F.col("is_new").eqNullSafe(False),
        }
    )
