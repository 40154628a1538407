"""A file-based lease that prevents concurrent writes to a store."""

import logging
import random
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from uuid import uuid4

from py4j.protocol import Py4JError

from footfall.sources.files import Folder

log = logging.getLogger(__name__)

_WAITER_PREFIX = "waiting-"


class StoreBusyError(RuntimeError):
    """Another job is writing to the store."""


class LeaseLostError(RuntimeError):
    """The lease could not be renewed in time, so another job may be writing."""


class Lease:
    """A reentrant lease, held by one thread for the duration of a ``with`` block.

    A job writes its own lock file before checking for others, so at most one of two concurrent
    jobs acquires the lease. The holder renews its lock file periodically. A killed job's file
    expires after ``ttl`` and is then ignored, so no manual cleanup is needed.
    ``on_success`` is called just before release if the outermost block exits without an exception.
    """

    def __init__(
        self,
        folder: Folder,
        ttl: timedelta = timedelta(minutes=5),
        on_success: Callable[[], None] = lambda: None,
    ):
        self._folder = folder
        self._term = ttl
        self._on_success = on_success
        self._holder = threading.RLock()
        self._depth = 0

    def __enter__(self) -> None:
        self._enter(ticket=None)

    def __exit__(self, exc_type: type | None, *exc_details) -> None:
        try:
            if self._depth == 1 and exc_type is None:
                self._on_success()
        finally:
            self._leave()

    @contextmanager
    def waiting(self, pause: float = 0.5) -> Iterator[None]:
        """Block until the lease is acquired, serving waiters in FIFO order.

        Each waiter keeps a ticket file in the lease directory. This prevents starvation: even a
        continuous writer, such as the streaming loader, has to queue behind it.
        """
        ticket_prefix = f"{_WAITER_PREFIX}{time.time_ns():020d}"
        ticket = None
        try:
            while True:
                try:
                    self._enter(ticket)
                    break
                except StoreBusyError:
                    ticket = self._replace(ticket, f"{ticket_prefix}-{uuid4().hex}")
                    time.sleep(random.uniform(0, 2 * pause))
        finally:
            if ticket:
                self._folder.remove(ticket)
        try:
            yield
        except BaseException:
            self._leave()
            raise
        self.__exit__(None)

    def check(self) -> None:
        """Raise ``LeaseLostError`` if the lease was acquired but has since expired."""
        if self._depth and self._has_run_out():
            raise LeaseLostError(f"the lease on {self._folder.path} has run out")

    def _enter(self, ticket: str | None) -> None:
        if not self._holder.acquire(blocking=False):
            raise StoreBusyError(f"another thread holds {self._folder.path}")
        try:
            if self._depth == 0:
                self._take(ticket)
        except BaseException:
            self._holder.release()
            raise
        self._depth += 1

    def _leave(self) -> None:
        self._depth -= 1
        try:
            if self._depth == 0:
                self._released.set()
                self._renewer.join()
                self._folder.remove(self._claim)
        finally:
            self._holder.release()

    def _take(self, ticket: str | None) -> None:
        self._renewed_at, self._claim = time.monotonic(), self._replace(
            None, uuid4().hex
        )
        mtimes = self._folder.modified()
        expiry_cutoff = mtimes.pop(self._claim) - self._term // timedelta(
            milliseconds=1
        )
        # Lock file names are hexadecimal, so they sort before all tickets, which sort oldest first.
        predecessors = (name for name in mtimes if ticket is None or name < ticket)
        if any(mtimes[name] > expiry_cutoff for name in predecessors):
            self._folder.remove(self._claim)
            raise StoreBusyError(f"another job holds {self._folder.path}")
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._renew, daemon=True)
        self._renewer.start()

    def _renew(self) -> None:
        while (
            not self._released.wait(self._term.total_seconds() / 5)
            and not self._has_run_out()
        ):
            started_at = time.monotonic()
            try:
                self._claim, self._renewed_at = (
                    self._replace(self._claim, uuid4().hex),
                    started_at,
                )
            except (OSError, Py4JError) as error:
                log.warning(
                    "could not renew the lease on %s: %s", self._folder.path, error
                )

    def _has_run_out(self) -> bool:
        return time.monotonic() - self._renewed_at >= self._term.total_seconds()

    def _replace(self, old_name: str | None, new_name: str) -> str:
        self._folder.write_text(new_name, "")
        if old_name:
            self._folder.remove(old_name)
        return new_name
