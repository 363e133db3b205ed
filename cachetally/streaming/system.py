"""Run streaming log ingestion together with its downstream live reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cachetally.functions.clock import UTC
from cachetally.reports.standard import BUSY_BYTES_THRESHOLD, BUSY_REQUESTS_THRESHOLD
from cachetally.schema import FEED_ORIGIN_SCHEMA, LOG_SCHEMA
from cachetally.sources.warehouse import Table
from cachetally.streaming import reports, sessions
from cachetally.streaming.batches import BatchHandler
from cachetally.streaming.ingest import start_ingest


class LiveReports(NamedTuple):
    """The four report tables of a log. Each is named `<log>__<field>`."""

    hit_ratios: Table
    busy_domains: Table
    user_sessions: Table
    last_queries: Table

    @classmethod
    def of(cls, log: Table) -> "LiveReports":
        return cls(*map(log.companion, cls._fields))

    def followers(
        self,
        origin_schema: StructType,
        busy_requests: int = BUSY_REQUESTS_THRESHOLD,
        busy_bytes: int = BUSY_BYTES_THRESHOLD,
    ) -> list[BatchHandler]:
        """Return handlers that update the reports from log rows with `origin_schema` columns."""
        return [
            reports.make_hit_ratios_handler(self.hit_ratios),
            reports.make_busy_domains_handler(
                self.busy_domains, busy_requests, busy_bytes
            ),
            sessions.make_user_sessions_handler(self.user_sessions),
            reports.make_last_queries_handler(
                self.last_queries, StructType([*LOG_SCHEMA, *origin_schema])
            ),
        ]


def start_logger_with_reports(
    lines: DataFrame,
    log: Table,
    checkpoint: str,
    time_zone: str = UTC,
    *,
    skip_challenges: bool = False,
    busy_requests: int = BUSY_REQUESTS_THRESHOLD,
    busy_bytes: int = BUSY_BYTES_THRESHOLD,
    **trigger,
) -> StreamingQuery:
    """Ingest a stream of lines and update the log's `LiveReports` with the rows each batch writes.

    The reports receive rows directly from the ingest job instead of reading the log's files, so
    compaction and rotation don't affect them.
    """
    handlers = LiveReports.of(log).followers(
        FEED_ORIGIN_SCHEMA, busy_requests, busy_bytes
    )
    options = {"skip_challenges": skip_challenges, "followers": handlers}
    return start_ingest(lines, log, checkpoint, time_zone, **options, **trigger)
