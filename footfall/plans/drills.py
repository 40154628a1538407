"""Fault injection: interrupt a job between two commits to test recovery on restart."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException

from footfall.sources.store import Store
from footfall.sources.table import Table


class PlannedStop(RuntimeError):
    """The failure injected by :func:`stopping_after`."""


@contextmanager
def stopping_after(
    store: Store, table: Table | None = None, required: bool = True
) -> Iterator[Store]:
    """Yield a view of ``store`` that fails right after its first commit (to ``table``, if given).

    The injected failure exits the ``with`` block and is suppressed; other failures propagate. If
    it is never triggered, recovery goes untested, which raises an error when ``required`` is true.
    """
    failure_injected = False

    def inject_failure(committed_table: Table) -> None:
        nonlocal failure_injected
        if table is None or committed_table.folder.path == table.folder.path:
            failure_injected = True
            raise PlannedStop(
                f"a drill stopped the job after a commit to {committed_table.folder.path}"
            )

    try:
        yield Store(store.spark, store.root.path, on_commit=inject_failure)
    except (PlannedStop, StreamingQueryException):
        if not failure_injected:
            raise
    if required and not failure_injected:
        raise RuntimeError(
            "the job ended without the commit after which it was to be stopped"
        )
