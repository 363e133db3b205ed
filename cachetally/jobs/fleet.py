"""Ingest lines from multiple proxies, each with its own table, time zone and auth challenge filter."""

import hashlib
import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.functions.clock import UTC, known_zones
from cachetally.jobs.log_table import (
    DEFAULT_LOG_TABLE,
    LogWriter,
    quarantine,
    get_quarantine_table,
)
from cachetally.operators import parsing
from cachetally.operators.joins import look_up
from cachetally.operators.slices import repartition_into_slices
from cachetally.schema import (
    FEED_LINES_SCHEMA,
    FEED_ORIGIN_SCHEMA,
    PROXY_SETTINGS_SCHEMA,
    conform_to_schema,
)
from cachetally.scratch import cached, materialise
from cachetally.session import run_concurrently
from cachetally.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

DEFAULT_SETTINGS = {
    "table_name": DEFAULT_LOG_TABLE,
    "time_zone": UTC,
    "skip_auth_challenges": False,
}

# Table names treated as unset, in addition to null.
_UNSET_TABLE_NAMES = ("", "0")

_PLAIN_TABLE_NAME = re.compile(r"[a-z0-9]+(_[a-z0-9]+)*")
_MAX_PLAIN_LENGTH = 64


def resolve_settings(proxies: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the effective settings for each `proxy`, listing the defaulted ones in `defaults`.

    A time zone that is not an exact IANA name is treated as unset. `listed` indicates whether the
    proxy has a row in `settings`.
    """
    zone_map = F.str_to_map(
        F.lit(",".join(f"{name}:{zone}" for name, zone in known_zones().items()))
    )
    table_name = F.col("table_name")
    configured_values = {
        "table_name": F.when(~table_name.isin(*_UNSET_TABLE_NAMES), table_name),
        "time_zone": F.try_element_at(zone_map, "time_zone"),
        "skip_auth_challenges": F.col("skip_auth_challenges"),
    }
    missing_names = [
        F.when(value.isNull(), name) for name, value in configured_values.items()
    ]
    proxy_settings = conform_to_schema(
        settings, PROXY_SETTINGS_SCHEMA, "the settings"
    ).withColumn("listed", F.lit(True))
    return proxies.join(proxy_settings, "proxy", "left").select(
        "proxy",
        *[
            F.coalesce(value, F.lit(DEFAULT_SETTINGS[name])).alias(name)
            for name, value in configured_values.items()
        ],
        F.array_compact(F.array(*missing_names)).alias("defaults"),
        F.col("listed").isNotNull().alias("listed"),
    )


def resolve_target_table(warehouse: Warehouse, table_name: str) -> Table:
    """Resolve a configured table name to a warehouse table.

    Names come from data and can be arbitrary strings. A name that the catalog would reject,
    lowercase or confuse with a companion table is replaced by a sanitised name plus a hash suffix.
    """
    if len(table_name) <= _MAX_PLAIN_LENGTH and _PLAIN_TABLE_NAME.fullmatch(table_name):
        return warehouse.table(table_name)
    sanitised_name = "_".join(re.findall("[a-z0-9]+", table_name.lower()))[
        :_MAX_PLAIN_LENGTH
    ]
    digest = hashlib.sha256(table_name.encode()).hexdigest()[:16]
    return warehouse.table(f"{sanitised_name or 'log'}__{digest}")


def ingest_fleet(
    lines: DataFrame, settings: DataFrame, warehouse: Warehouse
) -> dict[str, Table]:
    """Append each proxy's valid lines to its target table; return the tables by configured name."""
    return FleetWriter(warehouse).load(lines, settings)


class FleetWriter:
    """Routes lines to their target tables, reusing each table's writer across loads."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._writers: dict[str, LogWriter] = {}

    def load(
        self, lines: DataFrame, settings: DataFrame, *, may_repeat: bool = True
    ) -> dict[str, Table]:
        """Load `lines`, parsing them once and validating every target table before writing any.

        Rejected lines from all proxies go to the default table's quarantine. With `may_repeat`,
        lines already stored under the same settings are skipped.
        """
        spark = self._warehouse.spark
        lines = conform_to_schema(lines, FEED_LINES_SCHEMA, "the input")
        resolved_settings = materialise(
            resolve_settings(lines.select("proxy").distinct(), settings)
        )
        table_names = _log_defaults_and_list_tables(resolved_settings)
        self._writers |= run_concurrently(
            spark, self._open, set(table_names) - self._writers.keys()
        )

        lines_with_settings = look_up(
            lines,
            resolved_settings.select("proxy", *DEFAULT_SETTINGS),
            ["proxy"],
            spread_by="line_id",
        )
        parsed = parsing.parse_command_lines(
            repartition_into_slices(lines_with_settings, FEED_ORIGIN_SCHEMA.names),
            F.col("time_zone"),
        )
        parsed = parsing.mark_auth_challenges_skipped(
            parsed, F.col("skip_auth_challenges")
        )
        with cached(parsing.clear_line_unless_rejected(parsed)) as parsed:
            quarantine_table = get_quarantine_table(
                self._warehouse.table(DEFAULT_LOG_TABLE)
            )
            rejected = parsing.rejected_lines(parsed)
            quarantine(
                quarantine_table,
                rejected,
                FEED_ORIGIN_SCHEMA.names,
                may_repeat=may_repeat,
            )

            def write_to_table(name: str) -> None:
                writer = self._writers[name]
                requests = parsing.select_valid_requests(parsed).filter(
                    F.col("table_name") == name
                )
                with writer.turn():
                    writer.append(writer.unseen(requests) if may_repeat else requests)

            run_concurrently(spark, write_to_table, table_names)
        return {name: self._writers[name].log for name in table_names}

    def _open(self, name: str) -> LogWriter:
        return LogWriter(
            resolve_target_table(self._warehouse, name), FEED_ORIGIN_SCHEMA
        )


def compute_fleet_totals(warehouse: Warehouse, settings: DataFrame) -> DataFrame:
    """Aggregate the requests and traffic in each target table by proxy and day."""
    configured_tables = settings.select("table_name").dropna().distinct().collect()
    all_requests = warehouse.spark.createDataFrame(
        [], "table_name string, proxy string, date_day date, reply_size bigint"
    ).limit(0)
    for table_name in sorted(
        {DEFAULT_LOG_TABLE, *[row.table_name for row in configured_tables]}
    ):
        if (table := resolve_target_table(warehouse, table_name)).exists():
            rows = table.read().withColumn("table_name", F.lit(table_name))
            all_requests = all_requests.union(rows.select(all_requests.columns))
    return all_requests.groupBy("table_name", "proxy", "date_day").agg(
        F.count("*").alias("total_requests"), F.sum("reply_size").alias("total_traffic")
    )


def _log_defaults_and_list_tables(resolved_settings: DataFrame) -> list[str]:
    """Log a warning for each defaulted setting and return the target table names.

    Unlisted proxies are grouped together, so the collect is bounded by the size of the settings.
    """
    listed_proxy = F.when(F.col("listed"), F.col("proxy")).alias("proxy")
    groups = (
        resolved_settings.groupBy(listed_proxy, "table_name", "defaults")
        .count()
        .collect()
    )
    for proxy, _, defaults, count in groups:
        proxy_label = (
            f"unlisted proxies ({count})" if proxy is None else f"proxy {proxy!r}"
        )
        for name in defaults:
            logger.warning(
                "%s: no usable %s; using %r", proxy_label, name, DEFAULT_SETTINGS[name]
            )
    return sorted({group.table_name for group in groups})
