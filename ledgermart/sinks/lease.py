"""Lease-based locking that prevents concurrent runs in an output folder."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import timedelta
from threading import Event

from ledgermart.sinks.files import ConcurrentWriteError, Location, Version, VersionLog


class RunInProgressError(RuntimeError):
    """Raised when another run holds the lease."""


@contextmanager
def exclusive_run(
    folder: Location, term: timedelta = timedelta(minutes=2)
) -> Iterator[Callable[[], None]]:
    """Hold an exclusive lease on a folder for the duration of the `with` block.

    A background thread renews the lease. If the run is killed, the lease expires after `term`, so
    stale locks need no manual cleanup. Yields a function that raises if the lease has been lost.
    """
    lease_log = VersionLog(folder)
    stop_event = Event()

    def renew_lease(lease: Version) -> Version:
        try:
            return lease_log.commit(
                lease, {"expires": time.time() + term.total_seconds()}
            )
        except ConcurrentWriteError as error:
            raise RunInProgressError(f"another run has taken {folder.path}") from error

    def run_heartbeat(lease: Version) -> None:
        while not stop_event.wait(term.total_seconds() / 4):
            lease = renew_lease(lease)
        lease_log.commit(lease, {"expires": 0})

    previous_lease = lease_log.current()
    if previous_lease.content.get("expires", 0) > time.time():
        raise RunInProgressError(f"another run is active in {folder.path}")

    with ThreadPoolExecutor(max_workers=1) as executor:
        heartbeat = executor.submit(run_heartbeat, renew_lease(previous_lease))

        def check_lease() -> None:
            if heartbeat.done():
                heartbeat.result()

        try:
            yield check_lease
        finally:
            stop_event.set()
