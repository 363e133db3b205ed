"""Command-driven log rotation: an `R` line aggregates a proxy's requests since its previous `R`.

Lines and commands may arrive out of order or be duplicated. A late line belongs to a rotation
that is already stored, and a late command splits an existing rotation in two. In addition to the
pending rows and the summary, the job therefore stores every command and a narrow ledger of
rotated lines, which it uses to recompute only the rotations affected by a load.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cachetally.functions.clock import UTC
from cachetally.functions.measures import (
    descending,
    zero_if_null,
    count_requests,
    sum_traffic,
)
from cachetally.functions.status import is_hit
from cachetally.jobs.log_table import (
    quarantine,
    get_quarantine_table,
    require_time_zone,
)
from cachetally.operators import parsing
from cachetally.operators.joins import broadcast_if_small
from cachetally.operators.rollup import with_weights
from cachetally.operators.running import with_running_aggregates
from cachetally.schema import (
    FEED_LINES_SCHEMA,
    FEED_ORIGIN_SCHEMA,
    LOG_SCHEMA,
    ROTATIONS_SCHEMA,
    conform_to_schema,
)
from cachetally.scratch import cached, materialise
from cachetally.sources.days import collect_distinct_days, day_partition_filter
from cachetally.sources.ranges import Range, compute_covering_ranges, overlaps
from cachetally.sources.upserts import (
    replace_days,
    replace_partitions,
    apply_pending_commit,
)
from cachetally.sources.warehouse import Table

_ROTATION_KEYS = ["proxy", "rotation_id"]
_LEDGER_SCHEMA = StructType(
    [
        *FEED_ORIGIN_SCHEMA,
        LOG_SCHEMA["date_day"],
        LOG_SCHEMA["request_status"],
        LOG_SCHEMA["reply_size"],
    ]
)

# Pending rows are hash-partitioned by proxy, so a command scans only its proxy's partition.
_SENDER = StructField("sender", IntegerType())
_SENDERS = 4096


def rotations_of(detail: Table) -> Table:
    """Return the summary table for rows rotated out of `detail`."""
    return detail.companion("rotations")


def rotate_on_commands(lines: DataFrame, detail: Table, time_zone: str = UTC) -> None:
    """Load feed lines, aggregating rotated ones into the summary and writing the rest to `detail`."""
    RotatingLog(detail, time_zone).load(lines)


def build_rotation_report(detail: Table) -> DataFrame:
    """Return the stored rotations, plus totals for pending rows with a null `rotation_id`."""
    pending_totals = (
        with_weights(detail.read())
        .groupBy("proxy", "date_day")
        .agg(*_total_aggregations())
    )
    rotated_totals = rotations_of(detail).read()
    return rotated_totals.unionByName(pending_totals, allowMissingColumns=True).select(
        ROTATIONS_SCHEMA.names
    )


class RotatingLog:
    """Manages the rotation tables. This job owns `detail` and uses `line_id` as its row id.

    A rotation is identified by its command's `line_id`. Every load step is idempotent and rows
    are deleted from `detail` last, so an interrupted load can simply be rerun.
    """

    def __init__(self, detail: Table, time_zone: str = UTC):
        self._detail = detail
        self._time_zone = time_zone
        self._lease = detail.lease()
        with self._lease:
            if detail.exists() and _SENDER.name not in detail.schema.names:
                raise ValueError(
                    f"{detail.full_name} is the log of another job; name a new table"
                )
            detail.ensure(
                StructType([*LOG_SCHEMA, *FEED_ORIGIN_SCHEMA, _SENDER]),
                partition_by=_SENDER.name,
            )
            require_time_zone(detail, time_zone)
            self._rotations = rotations_of(detail).ensure(ROTATIONS_SCHEMA, by_day=True)
            self._commands = detail.companion("commands").ensure(ROTATIONS_SCHEMA[:2])
            self._ledger = detail.companion("ledger").ensure(_LEDGER_SCHEMA)
            self._catch_up()

    def load(self, lines: DataFrame) -> None:
        """Ingest `lines`. Previously loaded lines have no effect."""
        lines = conform_to_schema(lines, FEED_LINES_SCHEMA, "the input")
        parsed = parsing.parse_command_lines(lines, self._time_zone).withColumns(
            {
                "id": F.col("line_id"),
                "sender": F.pmod(F.hash("proxy"), F.lit(_SENDERS)),
                "rotates": parsing.command() == parsing.ROTATE_COMMAND,
            }
        )
        with self._lease, cached(parsing.clear_line_unless_rejected(parsed)) as parsed:
            if not self._lease.is_undisturbed:
                self._catch_up()
            rejected = parsing.rejected_lines(parsed)
            quarantine(
                get_quarantine_table(self._detail), rejected, FEED_ORIGIN_SCHEMA.names
            )
            self._store(parsed)

    def _catch_up(self) -> None:
        for table in (self._detail, self._rotations):
            table.find_unlisted_days()
            apply_pending_commit(table)

    def _store(self, parsed: DataFrame) -> None:
        has_rotation_by_sender = dict(
            parsed.groupBy("sender").agg(F.bool_or("rotates")).collect()
        )
        rotating_senders = [
            sender
            for sender, has_rotation in has_rotation_by_sender.items()
            if has_rotation
        ]
        id_ranges = compute_covering_ranges(parsed, "line_id")
        if rotating_senders:
            incoming_commands = parsed.filter("rotates").selectExpr(
                "proxy", "line_id AS rotation_id"
            )
            existing_commands = self._commands.read().filter(
                overlaps(id_ranges, "rotation_id")
            )
            self._commands.append(incoming_commands.subtract(existing_commands))

        pending_rows = self._detail.read().filter(
            F.col("sender").isin(list(has_rotation_by_sender))
        )
        valid_requests = parsing.select_valid_requests(parsed)
        affected_rotations = self._touched_rotations(parsed, id_ranges)
        latest_rotations = broadcast_if_small(
            affected_rotations.groupBy("proxy").agg(F.max("rotation_id").alias("last"))
        )
        if rotation_ranges := compute_covering_ranges(
            affected_rotations, "previous_id", "rotation_id"
        ):
            candidates = pending_rows.filter(
                F.col("sender").isin(rotating_senders)
            ).select(_LEDGER_SCHEMA.names)
            rows_to_rotate = (
                candidates.union(valid_requests.select(_LEDGER_SCHEMA.names))
                .join(latest_rotations, "proxy")
                .filter(_is_due_for_rotation())
            )
            self._total_anew(affected_rotations, rotation_ranges, rows_to_rotate)

        existing_rows = pending_rows.filter(overlaps(id_ranges, "line_id"))
        incoming_rows = (
            valid_requests.join(latest_rotations, "proxy", "left")
            .filter(~_is_due_for_rotation())
            .dropDuplicates(FEED_ORIGIN_SCHEMA.names)
        )
        self._detail.append(
            incoming_rows.join(existing_rows, FEED_ORIGIN_SCHEMA.names, "anti"),
            sort_by=["id"],
        )
        if rotating_senders:
            self._delete_rotated(rotating_senders, latest_rotations)

    def _delete_rotated(self, senders: list[int], latest_rotations: DataFrame) -> None:
        rows = (
            self._detail.read()
            .filter(F.col("sender").isin(senders))
            .join(latest_rotations, "proxy", "left")
        )
        if not rows.filter(_is_due_for_rotation()).isEmpty():
            replace_partitions(
                self._detail,
                senders,
                rows.filter(~_is_due_for_rotation()),
                sort_by=["id"],
            )

    def _touched_rotations(
        self, parsed: DataFrame, id_ranges: list[Range]
    ) -> DataFrame:
        """Return the rotations that overlap `id_ranges` for the proxies in this load."""
        previous_id = F.lag("rotation_id").over(
            Window.partitionBy("proxy").orderBy("rotation_id")
        )
        return materialise(
            self._commands.read()
            .join(parsed.select("proxy").distinct(), "proxy", "semi")
            .withColumn("previous_id", F.coalesce(previous_id, F.lit(-(2**63))))
            .filter(overlaps(id_ranges, "previous_id", "rotation_id"))
        )

    def _total_anew(
        self,
        affected_rotations: DataFrame,
        id_ranges: list[Range],
        rows_to_rotate: DataFrame,
    ) -> None:
        """Append `rows_to_rotate` to the ledger and recompute `affected_rotations` from it."""
        existing_entries = self._ledger.read().filter(overlaps(id_ranges, "line_id"))
        self._ledger.append(
            rows_to_rotate.join(
                existing_entries, FEED_ORIGIN_SCHEMA.names, "anti"
            ).distinct(),
            sort_by=["line_id"],
        )

        lines = self._ledger.read().filter(overlaps(id_ranges, "line_id"))
        boundaries = affected_rotations.selectExpr(
            "proxy", "explode(array(previous_id, rotation_id)) AS rotation_id"
        )
        boundaries = boundaries.filter(F.col("rotation_id") > -(2**63))
        totals = materialise(
            _aggregate_by_rotation(lines, boundaries).join(
                affected_rotations, _ROTATION_KEYS, "semi"
            )
        )
        existing_totals = self._rotations.read().filter(
            day_partition_filter(collect_distinct_days(totals))
        )
        replace_days(
            self._rotations,
            existing_totals.join(
                affected_rotations, _ROTATION_KEYS, "anti"
            ).unionByName(totals),
        )


def _is_due_for_rotation() -> Column:
    """Match lines at or before `last`, their proxy's latest rotation affected by the load."""
    return (F.col("line_id") <= F.col("last")).eqNullSafe(True)


def _total_aggregations() -> list[Column]:
    return [
        count_requests().alias("total_requests"),
        sum_traffic().alias("total_traffic"),
        zero_if_null(count_requests(is_hit())).alias("hit_requests"),
        zero_if_null(sum_traffic(is_hit())).alias("hit_traffic"),
    ]


def _aggregate_by_rotation(lines: DataFrame, commands: DataFrame) -> DataFrame:
    """Assign each line to its proxy's next rotation, then aggregate by rotation and day.

    In descending `line_id` order, the running minimum of `rotation_id` is the next command.
    """
    timeline = (
        with_weights(lines)
        .unionByName(
            commands.withColumn("line_id", F.col("rotation_id")),
            allowMissingColumns=True,
        )
        .withColumn("newest_first", descending("line_id"))
    )
    with_rotation_ids = with_running_aggregates(
        timeline,
        {"rotation_id": (F.min, F.col("rotation_id"))},
        groups=["proxy"],
        order=["newest_first"],
    )
    return (
        with_rotation_ids.filter("n IS NOT NULL")
        .groupBy(*_ROTATION_KEYS, "date_day")
        .agg(*_total_aggregations())
    )
