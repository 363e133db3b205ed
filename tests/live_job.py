"""Test harness that runs a streaming job batch by batch, with injected failures and restarts."""

from itertools import count

from cachetally.jobs.log_table import DEFAULT_LOG_TABLE
from cachetally.scratch import new_scratch_path
from cachetally.sources.datasets import stream_parquet
from tests.stopping import FaultInjectingWarehouse


class LiveJob:
    """A streaming job with its own input directory, table and checkpoint. `run` restarts it."""

    def __init__(self, spark, start, schema, **options):
        self.table = FaultInjectingWarehouse(spark).table(DEFAULT_LOG_TABLE)
        self._inbox = new_scratch_path(spark)
        self._checkpoint = new_scratch_path(spark)
        self._start = start
        self._schema = schema
        self._options = options
        self.run_id: str | None = None

    def deliver(self, df) -> "LiveJob":
        df.coalesce(1).write.mode("append").parquet(self._inbox)
        return self

    def run(self):
        stream_df = stream_parquet(self.table.spark, self._inbox, self._schema)
        query = self._start(
            stream_df, self.table, self._checkpoint, availableNow=True, **self._options
        )
        self.run_id = query.runId
        query.awaitTermination()
        return self.table.read()

    def stops(self, after_changes: int) -> bool:
        return self.table.warehouse.stops(self.run, after_changes)

    def run_with_every_stop(self, make_batch) -> int:
        """Fail batch n after its n-th change, then restart. Return the first n that didn't fail."""
        for batch_number in count(1):
            self.deliver(make_batch(batch_number))
            interrupted = self.stops(after_changes=batch_number)
            self.run()
            if not interrupted:
                assert batch_number > 1, "the job was never stopped"
                return batch_number
