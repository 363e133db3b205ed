"""Fault injection helpers that simulate a job crashing between storage writes."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from cachetally.scratch import new_scratch_path
from cachetally.session import run_concurrently
from cachetally.sources.warehouse import Table, Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate process termination."""


class FaultInjectingWarehouse(Warehouse):
    """An initially empty warehouse that counts data and metadata writes to inject crashes."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"test_{uuid4().hex}", new_scratch_path(spark))
        self.changes = 0
        self._last_change: int | None = None

    def table(self, name: str) -> Table:
        table = super().table(name)
        for method_name in ("append", "overwrite", "overwrite_days", "drop_days"):
            setattr(table, method_name, self._counted(getattr(table, method_name)))
        table.notes.update = self._counted(table.notes.update)
        return table

    def stops(self, job: Callable[[], object], after_changes: int) -> bool:
        """Crash `job` after `after_changes` writes. Return False if it finishes with fewer."""
        self._last_change = self.changes + after_changes
        try:
            job()
        except (SimulatedCrash, StreamingQueryException):
            if self.changes != self._last_change:
                raise
            return True
        finally:
            self._last_change = None
        return False

    def _counted(self, write_fn: Callable) -> Callable:
        def write_and_count(*args, **kwargs) -> None:
            write_fn(*args, **kwargs)
            self.changes += 1
            if self.changes == self._last_change:
                raise SimulatedCrash

        return write_and_count


def check_crash_recovery(
    spark: SparkSession, setup: Callable[[Warehouse], tuple[Callable, Callable]]
) -> None:
    """Crash a job after each of its writes in turn, rerun it, and verify the result.

    `setup` prepares the tables in a new warehouse and returns `(job, verify)` callables.
    """

    def crash_and_retry(after_changes: int) -> None:
        warehouse = FaultInjectingWarehouse(spark)
        job, verify = setup(warehouse)
        assert warehouse.stops(job, after_changes)
        job()
        verify()

    baseline = FaultInjectingWarehouse(spark)
    job, verify = setup(baseline)
    baseline.changes = 0
    job()
    verify()
    assert baseline.changes, "the job changed nothing"
    run_concurrently(spark, crash_and_retry, range(1, baseline.changes + 1))
