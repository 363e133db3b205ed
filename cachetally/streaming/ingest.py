"""Streaming log ingestion. Each line is written or quarantined exactly once across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from cachetally.files import SharedPath
from cachetally.functions.clock import UTC
from cachetally.jobs.command_rotation import RotatingLog
from cachetally.jobs.fleet import FleetWriter
from cachetally.jobs.ingest import write_parsed_lines
from cachetally.jobs.log_table import LogWriter, quarantine, get_quarantine_table
from cachetally.operators import parsing
from cachetally.operators.slices import repartition_into_slices
from cachetally.schema import (
    FEED_LINES_SCHEMA,
    FEED_ORIGIN_SCHEMA,
    FILE_ORIGIN_SCHEMA,
    PROXY_SETTINGS_SCHEMA,
    conform_to_schema,
)
from cachetally.scratch import cached
from cachetally.session import run_concurrently
from cachetally.sources.notes import MetadataStore
from cachetally.sources.text_files import (
    FILES_PER_BATCH,
    number_lines,
    stream_text_blocks,
)
from cachetally.sources.warehouse import Table, Warehouse
from cachetally.streaming.batches import MicroBatch, BatchHandler, start_foreach_batch


def start_ingest(
    lines: DataFrame,
    log: Table,
    checkpoint: str,
    time_zone: str = UTC,
    *,
    skip_challenges: bool = False,
    followers: Sequence[BatchHandler] = (),
    **trigger,
) -> StreamingQuery:
    """Append a stream of `(line_id, proxy, line)` to the log table, assigning contiguous ids.

    The handlers in `followers` receive the rows written by each micro-batch before it commits.
    """
    writer = LogWriter(log, FEED_ORIGIN_SCHEMA, time_zone)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            parsed_df = parsing.parse_command_lines(
                repartition_into_slices(batch_df, writer.origin), time_zone
            )
            parsed_df = parsing.mark_auth_challenges_skipped(parsed_df, skip_challenges)
            _store_and_dispatch(parsed_df, writer, batch, followers)

    return start_foreach_batch(
        conform_to_schema(lines, FEED_LINES_SCHEMA, "the stream"),
        process_batch,
        checkpoint,
        trigger,
    )


def start_ingest_without_resent(
    lines: DataFrame, log: Table, checkpoint: str, time_zone: str = UTC, **trigger
) -> StreamingQuery:
    """Like `start_ingest`, but deduplicate lines that a proxy resends, however late they arrive.

    Each row stores the SHA-256 of its line. Duplicates share a timestamp, so a batch only checks
    the log around its own timestamps, which avoids unbounded deduplication state.
    """
    lines = conform_to_schema(lines, FEED_LINES_SCHEMA, "the stream")
    lines = lines.withColumn("line_digest", F.unhex(F.sha2("line", 256)))
    parsed_df = parsing.clear_line_unless_rejected(
        parsing.parse_command_lines(lines, time_zone)
    )
    writer = LogWriter(log, FEED_ORIGIN_SCHEMA, time_zone)
    with writer.turn():
        log.extend(lines.select("line_digest").schema)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            rejected_df = parsing.rejected_lines(batch_df)
            quarantine(
                get_quarantine_table(log),
                rejected_df,
                writer.origin,
                may_repeat=batch.may_repeat,
            )
            valid_df = parsing.select_valid_requests(batch_df)
            grouped_by_line = valid_df.groupBy(valid_df.drop("line_id").columns)
            deduplicated_df = grouped_by_line.agg(F.min("line_id").alias("line_id"))
            with cached(deduplicated_df), writer.turn():
                new_df = writer.unseen(
                    deduplicated_df, identity=["proxy", "line_digest"]
                )
                writer.append(repartition_into_slices(new_df, writer.origin))

    return start_foreach_batch(parsed_df, process_batch, checkpoint, trigger)


def start_fleet_ingest(
    lines: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    read_settings: Callable[[], DataFrame],
    **trigger,
) -> StreamingQuery:
    """Append each proxy's lines to its own table. Settings changes apply from the next batch.

    Each batch snapshots its settings in the checkpoint before writing. A batch retried after a
    restart reuses the snapshot, so it can detect the lines it has already written.
    """
    fleet_writer = FleetWriter(warehouse)
    settings_store = MetadataStore(SharedPath(warehouse.spark, checkpoint) / "settings")

    def get_batch_settings(batch: MicroBatch) -> DataFrame:
        if settings_store.get("batch") != batch.number:
            settings_df = conform_to_schema(
                read_settings(), PROXY_SETTINGS_SCHEMA, "the settings"
            )
            (snapshot,) = settings_df.selectExpr(
                "to_json(collect_list(struct(*)))"
            ).first()
            settings_store.update(batch=batch.number, rows=snapshot)
        snapshot = F.from_json(
            F.lit(settings_store.get("rows")), ArrayType(PROXY_SETTINGS_SCHEMA)
        )
        return warehouse.spark.range(1, numPartitions=1).select(F.inline(snapshot))

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            fleet_writer.load(
                batch_df, get_batch_settings(batch), may_repeat=batch.may_repeat
            )

    return start_foreach_batch(
        conform_to_schema(lines, FEED_LINES_SCHEMA, "the stream"),
        process_batch,
        checkpoint,
        trigger,
    )


def start_rotating_ingest(
    lines: DataFrame, detail: Table, checkpoint: str, time_zone: str = UTC, **trigger
) -> StreamingQuery:
    """Ingest a stream of lines and roll up a proxy's rows whenever it sends a rotate command.

    The result does not depend on the arrival order of lines and commands.
    """
    log = RotatingLog(detail, time_zone)
    lines = conform_to_schema(lines, FEED_LINES_SCHEMA, "the stream")
    return start_foreach_batch(
        lines, lambda batch: log.load(batch.rows), checkpoint, trigger
    )


def start_folder_ingest(
    input_dir: str,
    log: Table,
    checkpoint: str,
    time_zone: str = UTC,
    *,
    layout: str = "command",
    skip_challenges: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    followers: Sequence[BatchHandler] = (),
    **trigger,
) -> StreamingQuery:
    """Ingest text files as they appear under `input_dir`. The checkpoint tracks processed files."""
    parse = parsing.PARSERS_BY_LAYOUT[layout]
    writer = LogWriter(log, FILE_ORIGIN_SCHEMA, time_zone)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as blocks_df:
            parsed_df = parse(
                repartition_into_slices(number_lines(blocks_df), writer.origin),
                time_zone,
            )
            parsed_df = parsing.mark_auth_challenges_skipped(parsed_df, skip_challenges)
            _store_and_dispatch(parsed_df, writer, batch, followers)

    blocks_df = stream_text_blocks(log.spark, input_dir, files_per_batch)
    return start_foreach_batch(blocks_df, process_batch, checkpoint, trigger)


def load_new_files(
    input_dir: str, log: Table, checkpoint: str, time_zone: str = UTC, **options
) -> None:
    """Run `start_folder_ingest` until all currently available files are loaded, e.g. from cron."""
    query = start_folder_ingest(
        input_dir, log, checkpoint, time_zone, availableNow=True, **options
    )
    query.awaitTermination()


def _store_and_dispatch(
    parsed_df: DataFrame,
    writer: LogWriter,
    batch: MicroBatch,
    followers: Sequence[BatchHandler],
) -> None:
    def dispatch(stored_df: DataFrame) -> None:
        with cached(stored_df):
            stored_batch = replace(batch, rows=stored_df)
            run_concurrently(
                writer.log.spark, lambda handler: handler(stored_batch), followers
            )

    write_parsed_lines(
        parsed_df,
        writer,
        may_repeat=batch.may_repeat,
        then=dispatch if followers else None,
    )
