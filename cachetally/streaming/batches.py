"""Start streaming queries that write micro-batches to tables with `foreachBatch`."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cachetally.sources.upserts import Progress, get_committed_positions
from cachetally.sources.warehouse import Table


@dataclass(frozen=True)
class MicroBatch:
    """The rows and metadata of one micro-batch."""

    rows: DataFrame
    number: int
    checkpoint: str
    # Only the first batch after startup can be a replay of one that a previous run partly applied.
    may_repeat: bool

    def progress_in(self, table: Table) -> Progress:
        """Return the progress to commit to `table` with this batch for exactly-once processing."""
        if table.exists() and self.number < get_committed_positions(table).get(
            self.checkpoint, 0
        ):
            raise RuntimeError(
                f"{table.full_name} is ahead of the checkpoint {self.checkpoint}"
            )
        return Progress(self.checkpoint, self.number)


# Writes a micro-batch to its tables. Must be idempotent, since a batch can be replayed.
BatchHandler = Callable[[MicroBatch], object]


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger: Mapping[str, Any],
) -> StreamingQuery:
    """Start a streaming query that calls `handler` for each micro-batch of `stream_df`."""
    is_first_batch = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        handler(
            MicroBatch(
                batch_df, batch_id, checkpoint.rstrip("/"), may_repeat=is_first_batch
            )
        )
        is_first_batch = False

    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(process_batch).start()
