"""Replay a stored table through a streaming job."""

from collections.abc import Callable, Iterable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cachetally.files import SharedPath
from cachetally.scratch import new_scratch_path
from cachetally.sources.datasets import stream_parquet
from cachetally.sources.warehouse import Table, Warehouse

Target = TypeVar("Target", Table, Warehouse)

# Starts a streaming query, given its input stream, write target and checkpoint directory.
StartJob = Callable[[DataFrame, Target, str], StreamingQuery]


class StreamReplay:
    """Splits `rows` into streaming input batches, numbered from 0 in `arrival_col` order."""

    def __init__(self, rows: DataFrame, arrival_col: str, batches: int):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = SharedPath(self._spark, new_scratch_path(self._spark))
        self._waiting, self._inbox = self._folder / "waiting", self._folder / "inbox"
        boundaries = rows.approxQuantile(
            arrival_col, [i / batches for i in range(1, batches)], 0.01
        )
        batch_id = sum(
            ((F.col(arrival_col) > boundary).cast("int") for boundary in boundaries),
            F.lit(0),
        )
        rows.withColumn("batch", batch_id).write.partitionBy("batch").parquet(
            self._waiting.uri
        )
        self._inbox.make_folder()

    def run(
        self, start_job: StartJob[Target], target: Target, batch_ids: Iterable[int]
    ) -> None:
        """Start or resume the job, process the given batches one at a time, and stop it."""
        stream_df = stream_parquet(self._spark, f"{self._inbox.uri}/*", self._schema)
        query = start_job(stream_df, target, (self._folder / "checkpoint").uri)
        try:
            for batch_id in batch_ids:
                if (batch_dir := self._waiting / f"batch={batch_id}").exists():
                    batch_dir.move_to(self._inbox / str(batch_id))
                query.processAllAvailable()
        finally:
            query.stop()


def replay(
    rows: DataFrame,
    arrival_col: str,
    start_job: StartJob[Target],
    target: Target,
    batches: int = 2,
) -> None:
    """Replay all of `rows` through a streaming job, in batches ordered by `arrival_col`.

    The job is stopped before the last batch and resumed from its checkpoint, so the output
    reflects what it would have produced from the same data in production.
    """
    stream_replay = StreamReplay(rows, arrival_col, batches)
    stream_replay.run(start_job, target, range(batches - 1))
    stream_replay.run(start_job, target, [batches - 1])
