"""Maintenance commands for the log table. Each is safe to rerun after an interruption."""

import logging
from argparse import Namespace

from cachetally.cli.arguments import (
    DATE_RANGE_ARGS,
    FEED_ARG,
    LOG_TABLE_ARG,
    SKETCH_TABLE_ARG,
    SUMMARY_TABLE_ARG,
    TIME_ZONE_ARG,
    argument,
    command,
    day_or_age,
    filter_by_date_range,
)
from cachetally.jobs.compaction import compact
from cachetally.jobs.daily_totals import refresh_daily_totals, initialise_daily_totals
from cachetally.jobs.rotation import rotate, write_rollup
from cachetally.jobs.sketches import store_reach_sketches
from cachetally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@command(
    "rotate",
    argument(
        "--cutoff",
        "first day to keep, as 2024-03-18 or 30d",
        type=day_or_age,
        required=True,
    ),
    LOG_TABLE_ARG,
    SUMMARY_TABLE_ARG,
)
def _rotate(warehouse: Warehouse, options: Namespace) -> None:
    """Add the rows from before a day to the summary, then delete them."""
    rotate(
        warehouse.table(options.table), warehouse.table(options.summary), options.cutoff
    )


@command("compact", LOG_TABLE_ARG)
def _compact(warehouse: Warehouse, options: Namespace) -> None:
    """Merge the small files of the log's closed days."""
    logger.info("rewrote these days: %s", compact(warehouse.table(options.table)))


@command(
    "rollup",
    LOG_TABLE_ARG,
    *DATE_RANGE_ARGS,
    argument("--into", "the target table", default="daily_rollup")
)
def _rollup(warehouse: Warehouse, options: Namespace) -> None:
    """Store an additive summary of the log's days, and leave the log as it is."""
    log_df = filter_by_date_range(warehouse.table(options.table).read(), options)
    write_rollup(log_df, warehouse.table(options.into))


@command("sketch", LOG_TABLE_ARG, *DATE_RANGE_ARGS, SKETCH_TABLE_ARG)
def _sketch(warehouse: Warehouse, options: Namespace) -> None:
    """Store mergeable sketches of each domain's daily clients."""
    log_df = filter_by_date_range(warehouse.table(options.table).read(), options)
    store_reach_sketches(log_df, warehouse.table(options.sketches))


@command(
    "refresh",
    FEED_ARG,
    TIME_ZONE_ARG,
    argument("--report", "the table of daily totals", default="daily_totals"),
    argument(
        "--start-from", "a log table without these lines, which the first run totals"
    ),
)
def _refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Add new lines to the stored totals of the days that they touch."""
    report_table = warehouse.table(options.report)
    if options.start_from:
        initialise_daily_totals(
            warehouse.table(options.start_from).read(), report_table
        )
    refresh_daily_totals(
        warehouse.spark.read.parquet(options.lines), report_table, options.time_zone
    )


COMMANDS = [_rotate, _compact, _rollup, _sketch, _refresh]
