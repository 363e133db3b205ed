"""Lease-based locking that serialises table writes within and across processes.

Implements Lamport's bakery algorithm on a shared folder: a job creates a numbered ticket file and
waits until no lower ticket remains. The file system only needs list-after-write consistency.
A heartbeat keeps refreshing each ticket, so the ticket of a crashed job soon expires.
"""

import time
from contextlib import ExitStack
from threading import Event, Thread
from uuid import uuid4

from cachetally.files import SharedPath

EXPIRY_SECONDS = 120.0

_POLL_SECONDS = 0.1
_CHOOSING_PREFIX = "drawing-"
_TICKET_PREFIX = "ticket-"

# Leases held by this process, keyed by folder URI.
_held_leases: dict[str, "Lease"] = {}


class LeaseLostError(RuntimeError):
    """The lease expired while the job was stalled, so another job may have acquired it."""


class Lease:
    """An exclusive, non-reentrant lease on a table. `with lease:` blocks until it is acquired.

    While the lease is held, `is_undisturbed` is true if this instance was also the previous holder
    and exited without an error. In that case, any table state the job has cached is still valid.
    """

    def __init__(self, folder: SharedPath, expiry_seconds: float = EXPIRY_SECONDS):
        self._folder = folder
        self._expiry = expiry_seconds
        self._name = uuid4().hex
        self._ended_well = self.is_undisturbed = False

    def __enter__(self) -> "Lease":
        with ExitStack() as stack:
            self._draw_ticket(stack)
            self._keep_alive(stack)
            while (
                self._live(_CHOOSING_PREFIX)
                or min(self._live(_TICKET_PREFIX)) != self._own_file
            ):
                self.confirm()
                time.sleep(_POLL_SECONDS)
            holder_file = self._folder / "holder"
            self.is_undisturbed = (
                self._ended_well and holder_file.read_text() == self._name
            )
            if not self.is_undisturbed:
                holder_file.write_text(self._name)
            _held_leases[self._folder.uri] = self
            stack.callback(_held_leases.pop, self._folder.uri, None)
            self._turn = stack.pop_all()
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._ended_well = exc_type is None
        self._turn.close()

    def confirm(self) -> None:
        """Raise `LeaseLostError` if the ticket was not refreshed before it expired."""
        if self._has_lapsed():
            raise LeaseLostError(
                f"the lease in {self._folder.uri} has lapsed; run the job again"
            )

    def _draw_ticket(self, stack: ExitStack) -> None:
        self._own_file, self._touched = (
            f"{_CHOOSING_PREFIX}{self._name}",
            time.monotonic(),
        )
        with self._folder.marker(self._own_file):
            ticket_number = 1 + max(
                (int(name.split("-")[1]) for name in self._live(_TICKET_PREFIX)),
                default=0,
            )
            self._own_file = f"{_TICKET_PREFIX}{ticket_number:012}-{self._name}"
            stack.enter_context(self._folder.marker(self._own_file))

    def _keep_alive(self, stack: ExitStack) -> None:
        def send_heartbeats() -> None:
            while not stop_event.wait(self._expiry / 10) and not self._has_lapsed():
                started_at = time.monotonic()
                (self._folder / self._own_file).write_text("")
                self._touched = started_at

        stop_event = Event()
        heartbeat_thread = Thread(target=send_heartbeats, daemon=True)
        heartbeat_thread.start()
        stack.callback(heartbeat_thread.join)
        stack.callback(stop_event.set)

    def _live(self, prefix: str) -> list[str]:
        """List the unexpired files whose names start with `prefix`.

        Ages are relative to this job's own file, so they depend only on the file system's clock.
        """
        mtimes = self._folder.modification_times()
        cutoff = mtimes[self._own_file] - self._expiry
        return [
            name
            for name, mtime in mtimes.items()
            if name.startswith(prefix) and mtime >= cutoff
        ]

    def _has_lapsed(self) -> bool:
        return time.monotonic() - self._touched > self._expiry


def check_lease(folder: SharedPath) -> None:
    """Raise `LeaseLostError` if this process holds the lease in `folder` and it has expired."""
    if lease := _held_leases.get(folder.uri):
        lease.confirm()
