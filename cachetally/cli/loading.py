"""Commands that ingest raw lines and existing logs into the warehouse."""

import logging
from argparse import Namespace

from pyspark.sql import DataFrame

from cachetally.cli.arguments import (
    FEED_ARG,
    LOG_TABLE_ARG,
    THRESHOLD_ARGS,
    TIME_ZONE_ARG,
    argument,
    command,
)
from cachetally.files import SharedPath
from cachetally.jobs import conversion
from cachetally.jobs.backfill import backfill
from cachetally.jobs.command_rotation import rotate_on_commands
from cachetally.jobs.dump_import import import_dump
from cachetally.jobs.fleet import ingest_fleet
from cachetally.jobs.ingest import import_stock_lines, ingest_lines
from cachetally.jobs.publishing import ingest_and_report
from cachetally.jobs.recovery import recover_rejected
from cachetally.operators.cleaning import reduce_urls_to_domains
from cachetally.operators.parsing import PARSERS_BY_LAYOUT
from cachetally.schema import (
    FEED_LINES_SCHEMA,
    FEED_ORIGIN_SCHEMA,
    FILE_ORIGIN_SCHEMA,
    LOG_SCHEMA,
)
from cachetally.sources.datasets import stream_parquet
from cachetally.sources.text_files import read_text_lines
from cachetally.sources.warehouse import Warehouse
from cachetally.streaming import ingest, reports, sessions
from cachetally.streaming.system import LiveReports, start_logger_with_reports

logger = logging.getLogger(__name__)

# Map each streaming job to its start function, input schema and supported options.
_LOGGING = ["time_zone", "skip_challenges"]
_BUSY = ["busy_requests", "busy_bytes"]
_STREAMING_JOBS = {
    "ingest": (ingest.start_ingest, FEED_LINES_SCHEMA, _LOGGING),
    "ingest-with-reports": (
        start_logger_with_reports,
        FEED_LINES_SCHEMA,
        _LOGGING + _BUSY,
    ),
    "ingest-without-resent": (
        ingest.start_ingest_without_resent,
        FEED_LINES_SCHEMA,
        ["time_zone"],
    ),
    "ingest-rotating": (ingest.start_rotating_ingest, FEED_LINES_SCHEMA, ["time_zone"]),
    "daily-rollup": (reports.start_daily_rollup, FEED_LINES_SCHEMA, ["time_zone"]),
    "proxy-load": (reports.start_proxy_load, FEED_LINES_SCHEMA, []),
    "hit-ratios": (reports.start_hit_ratios, LOG_SCHEMA, []),
    "busy-domains": (reports.start_busy_domains, LOG_SCHEMA, _BUSY),
    "last-queries": (reports.start_last_queries, LOG_SCHEMA, []),
    "user-sessions": (sessions.start_user_sessions, LOG_SCHEMA, []),
}

_ARCHIVE_ARGS = (
    argument("lines", "text files in the stock layout"),
    argument(
        "--parquet",
        "read Parquet with file_name, line_no and line",
        action="store_true",
    ),
)
_FLEET_SETTINGS_ARG = argument("settings", "each proxy's settings, as Parquet or .csv")
_SKIP_CHALLENGES_ARG = argument(
    "--skip-challenges", "leave out sign-in challenges", action="store_true"
)
_RENAME_ARG = argument(
    "--rename",
    "read the source's column OLD as NEW; may be repeated",
    metavar="OLD=NEW",
    action="append",
    type=lambda pair: pair.split("=", 1),
)
_STREAMING_ARGS = (
    argument(
        "--checkpoint",
        "a shared folder that remembers the job's progress",
        required=True,
    ),
    argument("--every", "keep running with this interval, such as '1 minute'"),
)


@command(
    "ingest",
    FEED_ARG,
    LOG_TABLE_ARG,
    TIME_ZONE_ARG,
    _SKIP_CHALLENGES_ARG,
    argument("--report", "publish a daily report here"),
)
def _ingest(warehouse: Warehouse, options: Namespace) -> None:
    """Append lines in the command layout to the log."""
    lines_df = warehouse.spark.read.parquet(options.lines)
    log_table = warehouse.table(options.table)
    load_options = {
        "time_zone": options.time_zone,
        "skip_challenges": options.skip_challenges,
    }
    if options.report:
        ingest_and_report(
            lines_df, log_table, warehouse.table(options.report), **load_options
        )
    else:
        ingest_lines(lines_df, log_table, **load_options)


@command("ingest-fleet", FEED_ARG, _FLEET_SETTINGS_ARG)
def _ingest_fleet(warehouse: Warehouse, options: Namespace) -> None:
    """Append each proxy's lines to its own table, as its settings say."""
    lines_df = warehouse.spark.read.parquet(options.lines)
    ingest_fleet(lines_df, _read_fleet_settings(warehouse, options), warehouse)


@command("stream-fleet", FEED_ARG, _FLEET_SETTINGS_ARG, *_STREAMING_ARGS)
def _stream_fleet(warehouse: Warehouse, options: Namespace) -> None:
    """Run ingest-fleet as a live job, which reads the settings anew for each batch."""
    ingest.start_fleet_ingest(
        stream_parquet(warehouse.spark, options.lines, FEED_LINES_SCHEMA),
        warehouse,
        options.checkpoint,
        lambda: _read_fleet_settings(warehouse, options),
        **_get_trigger_options(options),
    ).awaitTermination()


@command("ingest-rotating", FEED_ARG, LOG_TABLE_ARG, TIME_ZONE_ARG)
def _ingest_rotating(warehouse: Warehouse, options: Namespace) -> None:
    """Append lines, and summarise a proxy's rows at each of its rotate commands."""
    lines_df = warehouse.spark.read.parquet(options.lines)
    rotate_on_commands(lines_df, warehouse.table(options.table), options.time_zone)


@command(
    "load-folder",
    argument("folder", "a growing folder of text files, plain or compressed"),
    argument(
        "--layout",
        "the layout of their lines",
        choices=PARSERS_BY_LAYOUT,
        default="command",
    ),
    LOG_TABLE_ARG,
    TIME_ZONE_ARG,
    _SKIP_CHALLENGES_ARG,
    argument(
        "--live-reports",
        "keep the log's four live reports current",
        action="store_true",
    ),
    *THRESHOLD_ARGS,
    *_STREAMING_ARGS,
)
def _load_folder(warehouse: Warehouse, options: Namespace) -> None:
    """Append the text files that no earlier run has loaded."""
    log_table = warehouse.table(options.table)
    followers = []
    if options.live_reports:
        thresholds = options.busy_requests, options.busy_bytes
        followers = LiveReports.of(log_table).followers(FILE_ORIGIN_SCHEMA, *thresholds)
    ingest.start_folder_ingest(
        options.folder,
        log_table,
        options.checkpoint,
        options.time_zone,
        layout=options.layout,
        skip_challenges=options.skip_challenges,
        followers=followers,
        **_get_trigger_options(options),
    ).awaitTermination()


@command(
    "stream",
    argument("job", "what to keep current", choices=_STREAMING_JOBS),
    argument("folder", "a growing folder of Parquet files with lines or log rows"),
    argument("table", "the table that the job writes"),
    TIME_ZONE_ARG,
    argument("--skip-challenges", "when logging: leave them out", action="store_true"),
    *THRESHOLD_ARGS,
    *_STREAMING_ARGS,
)
def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Run a live job on the files that it hasn't seen."""
    start_query, schema, option_names = _STREAMING_JOBS[options.job]
    if SharedPath(warehouse.spark, options.folder).uri.startswith(
        f"{warehouse.folder.uri}/"
    ):
        raise SystemExit(
            "compaction rewrites a table's files, so following them would count rows twice; "
            "use the job ingest-with-reports, or load-folder --live-reports"
        )
    start_query(
        stream_parquet(warehouse.spark, options.folder, schema),
        warehouse.table(options.table),
        options.checkpoint,
        **{name: getattr(options, name) for name in option_names},
        **_get_trigger_options(options),
    ).awaitTermination()


@command("import-stock", *_ARCHIVE_ARGS, LOG_TABLE_ARG, TIME_ZONE_ARG)
def _import_stock(warehouse: Warehouse, options: Namespace) -> None:
    """Append the proxies' own log files to the log."""
    log_table = warehouse.table(options.table)
    import_stock_lines(_read_archive(warehouse, options), log_table, options.time_zone)


@command("backfill", *_ARCHIVE_ARGS, LOG_TABLE_ARG, TIME_ZONE_ARG)
def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Append the requests of the proxies' own files that the log lacks."""
    log_table = warehouse.table(options.table)
    restored_df = backfill(
        _read_archive(warehouse, options), log_table, options.time_zone
    )
    logger.info("%s: restored %d requests", log_table.full_name, restored_df.count())


@command(
    "recover",
    LOG_TABLE_ARG,
    TIME_ZONE_ARG,
    argument(
        "--files",
        "take the lines of text files, not those of a feed",
        action="store_true",
    ),
)
def _recover(warehouse: Warehouse, options: Namespace) -> None:
    """Repair what can be repaired of the log's rejected lines, and append it."""
    log_table = warehouse.table(options.table)
    origin_schema = FILE_ORIGIN_SCHEMA if options.files else FEED_ORIGIN_SCHEMA
    recovered_count = recover_rejected(log_table, options.time_zone, origin_schema)
    logger.info("%s: recovered %d lines", log_table.full_name, recovered_count)


@command(
    "convert",
    argument("source", "Parquet files with the columns of a log table"),
    LOG_TABLE_ARG,
    _RENAME_ARG,
    argument(
        "--full-urls", "reduce the source's whole URLs to domains", action="store_true"
    ),
    argument("--time-zone", "count the days anew in this IANA zone"),
)
def _convert(warehouse: Warehouse, options: Namespace) -> None:
    """Store an existing log as a new table, keeping its ids."""
    column_mapping = dict(options.rename or [])
    log_df = warehouse.spark.read.parquet(options.source).withColumnsRenamed(
        column_mapping
    )
    target_table = warehouse.table(options.table)
    if options.full_urls:
        log_df = reduce_urls_to_domains(log_df)
    if options.time_zone:
        conversion.convert_time_zone(log_df, target_table, options.time_zone)
    else:
        conversion.copy_log(log_df, target_table)


@command(
    "import-dump",
    argument("dump", "a file or folder with a tab-separated dump of a log table"),
    LOG_TABLE_ARG,
    argument(
        "--columns", "the dump's columns, if not the log's", nargs="+", metavar="NAME"
    ),
    _RENAME_ARG,
    argument("--lenient", "take any value that fits its column", action="store_true"),
)
def _import_dump(warehouse: Warehouse, options: Namespace) -> None:
    """Take over a relational log table, keeping its ids and quarantining damaged records."""
    lines_df = read_text_lines(warehouse.spark, options.dump)
    log_table = warehouse.table(options.table)
    column_mapping = dict(options.rename or [])
    import_dump(
        lines_df,
        log_table,
        options.columns or LOG_SCHEMA.names,
        column_mapping,
        strict=not options.lenient,
    )


def _read_archive(warehouse: Warehouse, options: Namespace) -> DataFrame:
    if options.parquet:
        return warehouse.spark.read.parquet(options.lines)
    return read_text_lines(warehouse.spark, options.lines)


def _read_fleet_settings(warehouse: Warehouse, options: Namespace) -> DataFrame:
    file_format = "csv" if options.settings.endswith(".csv") else "parquet"
    return warehouse.spark.read.load(options.settings, file_format, header=True)


def _get_trigger_options(options: Namespace) -> dict:
    return (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )


COMMANDS = [
    _ingest,
    _ingest_fleet,
    _stream_fleet,
    _ingest_rotating,
    _load_folder,
    _stream,
    _import_stock,
    _backfill,
    _recover,
    _convert,
    _import_dump,
]
