"""Lease-based file locks that allow one run per table at a time, even across applications."""

from __future__ import annotations

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from lakeferry.errors import TableBusy
from lakeferry.storage.files import FileSystemClient, ScratchPath

LEASE_SECONDS = 300.0
ACQUIRE_TIMEOUT_SECONDS = 3600.0

log = logging.getLogger(__name__)


class LeaseLock:
    """A lock that remains held as long as its lock file is renewed before the lease expires."""

    def __init__(self, lock_file: ScratchPath, subject: str, lease: float):
        self._own = lock_file
        self._subject = subject
        self._lease = lease
        self._renewed_at = time.monotonic()

    def require_held(self) -> None:
        """Raise ``TableBusy`` if the lease has expired. Call this before modifying the locked resource."""
        if self._has_lapsed():
            raise TableBusy(
                f"the claim on {self._subject} has lapsed, so another run may hold it"
            )

    def keep_fresh(self, released: threading.Event) -> None:
        """Renew the lease until released. Failed renewals are retried, but an expired lease stays expired."""
        while not released.wait(self._lease / 10) and not self._has_lapsed():
            started_at = time.monotonic()
            try:
                self._own.files.touch(self._own.path)
            except Exception as error:
                log.warning("could not renew the claim on %s: %s", self._subject, error)
            else:
                if not self._has_lapsed():
                    self._renewed_at = started_at

    def _has_lapsed(self) -> bool:
        return time.monotonic() - self._renewed_at > self._lease


@contextmanager
def claim(
    files: FileSystemClient,
    folder: str,
    subject: str,
    wait: float = ACQUIRE_TIMEOUT_SECONDS,
    lease: float = LEASE_SECONDS,
) -> Iterator[LeaseLock]:
    """Acquire an exclusive lock on ``subject``, waiting up to ``wait`` seconds for the current holder.

    Each run creates its own lock file in ``folder`` and proceeds if it then finds no other for the same
    subject. Runs that detect each other both retry with randomized backoff. The holder renews its file
    with a heartbeat, so the lock of a crashed application expires after ``lease`` seconds.
    """
    lock_file = ScratchPath(files, folder, subject)
    deadline = time.monotonic() + wait
    backoff = 0.05
    files.touch(lock_file.path)
    while _has_competing_lock(lock_file, folder, subject, lease):
        lock_file.remove()
        if time.monotonic() >= deadline:
            raise TableBusy(f"another run holds {subject}")
        time.sleep(random.uniform(backoff, 2 * backoff))
        backoff = min(2 * backoff, 10.0)
        files.touch(lock_file.path)

    lock = LeaseLock(lock_file, subject, lease)
    released = threading.Event()
    heartbeat = threading.Thread(target=lock.keep_fresh, args=[released], daemon=True)
    heartbeat.start()
    try:
        yield lock
    finally:
        released.set()
        heartbeat.join()
        lock_file.remove()


def _has_competing_lock(
    lock_file: ScratchPath, folder: str, subject: str, lease: float
) -> bool:
    files = lock_file.files
    other_locks = [
        n
        for n in files.names(folder)
        if n != lock_file.name and n.rpartition("-")[0] == subject
    ]
    if not other_locks:
        return False
    expiry_cutoff = files.modified_at(lock_file.path) - lease
    return any(
        (files.modified_at(f"{folder}/{name}") or 0) > expiry_cutoff
        for name in other_locks
    )
