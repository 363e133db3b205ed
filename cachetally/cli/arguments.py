"""Helpers for defining CLI subcommands, and the arguments they share."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.functions.clock import UTC
from cachetally.jobs.log_table import DEFAULT_LOG_TABLE
from cachetally.jobs.rotation import DEFAULT_SUMMARY_TABLE
from cachetally.reports.standard import BUSY_BYTES_THRESHOLD, BUSY_REQUESTS_THRESHOLD
from cachetally.sources.warehouse import Warehouse

Argument = Callable[[ArgumentParser], object]
CommandHandler = Callable[[Warehouse, Namespace], None]


class Command(NamedTuple):
    """A CLI subcommand. The docstring of `run` is used as its help text."""

    name: str
    run: CommandHandler
    arguments: tuple[Argument, ...]


def command(name: str, *arguments: Argument) -> Callable[[CommandHandler], Command]:
    """Return a decorator that wraps a handler in a `Command` with the given name."""
    return lambda handler: Command(name, handler, arguments)


def argument(name: str, description: str, **kwargs) -> Argument:
    """Define a CLI argument, forwarding `kwargs` to `ArgumentParser.add_argument`."""
    help_text = (
        f"{description} (default: %(default)s)" if "default" in kwargs else description
    )
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def day_or_age(text: str) -> date:
    """Parse an ISO date, or a relative age such as 30d (useful for nightly runs)."""
    if text.endswith("d"):
        return datetime.now(timezone.utc).date() - timedelta(days=int(text[:-1]))
    return date.fromisoformat(text)


def filter_by_date_range(df: DataFrame, options: Namespace) -> DataFrame:
    """Filter to the inclusive range set by `DATE_RANGE_ARGS`, pruning other date partitions."""
    if options.first_day:
        df = df.filter(F.col("date_day") >= options.first_day)
    if options.last_day:
        df = df.filter(F.col("date_day") <= options.last_day)
    return df


DATE_RANGE_ARGS = (
    argument(
        "--first-day", "leave out earlier days; as 2024-03-18 or 30d", type=day_or_age
    ),
    argument("--last-day", "leave out later days", type=day_or_age),
)
FEED_ARG = argument("lines", "Parquet files with line_id, proxy and line")
LOG_TABLE_ARG = argument("--table", "the log table", default=DEFAULT_LOG_TABLE)
SUMMARY_TABLE_ARG = argument(
    "--summary", "the table of rotated rows", default=DEFAULT_SUMMARY_TABLE
)
SKETCH_TABLE_ARG = argument(
    "--sketches", "the table of daily sketches", default="reach_sketches"
)
TIME_ZONE_ARG = argument(
    "--time-zone", "the IANA zone in which days are counted", default=UTC
)
THRESHOLD_ARGS = (
    argument(
        "--busy-requests",
        "a busy domain's daily requests",
        type=int,
        default=BUSY_REQUESTS_THRESHOLD,
    ),
    argument(
        "--busy-bytes",
        "a busy domain's daily traffic",
        type=int,
        default=BUSY_BYTES_THRESHOLD,
    ),
)
