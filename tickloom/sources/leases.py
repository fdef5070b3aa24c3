"""Lease-based locks on named resources, such as a table's day partitions, for jobs that share only a file system.

A job writes its lease before checking for conflicting ones, so when two jobs contend for a resource, at
least one detects the conflict, backs off and retries. This requires only list-after-write consistency,
not atomic file creation. The holder renews its lease in a background thread. A lease that has not been
renewed for ``spark.tickloom.leaseSeconds``, by the file system's clock, is assumed to belong to a failed
job and is ignored. A lease is only ever deleted by the job that created it.

To prevent writer starvation, a job waiting for an exclusive lease writes a separate waiting lease, and new
shared requests queue behind it. A thread that already holds any lease bypasses the queue to avoid
deadlock, since the waiting job may be blocked on that thread, directly or indirectly.
"""

from __future__ import annotations

import json
import logging
import random
import threading
import time
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from tickloom.sources import files
from tickloom.sources.scratch import ScratchDir

ALL_RESOURCES = "*"
LEASE_SECONDS_KEY = "spark.tickloom.leaseSeconds"
DEFAULT_LEASE_SECONDS = 120

_RENEWALS_PER_LEASE = 5
_FIRST_WAIT_SECONDS = 0.05
_LONGEST_WAIT_SECONDS = 1.0
_HELD_LEASES: ContextVar[tuple[_Lease, ...]] = ContextVar("leases", default=())

logger = logging.getLogger(__name__)


class LeaseLostError(RuntimeError):
    """A lease expired before it was renewed, so another job may have acquired the resource."""


class LeaseConflictError(RuntimeError):
    """A non-blocking acquire failed because another job has a conflicting lease."""


@contextmanager
def hold(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] = (ALL_RESOURCES,),
    shared: bool = False,
    patient: bool = True,
) -> Iterator[None]:
    """Acquire a lease on all of ``names`` in ``folder``, blocking until available, and hold it for the block.

    Any number of jobs may hold a ``shared`` lease on a resource. Leases are reentrant: resources already
    held by an enclosing block in the same thread are not reacquired. Upgrading such a lease from shared to
    exclusive would deadlock and raises ``RuntimeError``. If ``patient`` is false, a conflict raises
    ``LeaseConflictError`` instead of blocking.
    """
    held_leases = [lease for lease in _HELD_LEASES.get() if lease.folder == folder]
    held_names = {
        name
        for lease in held_leases
        if shared or not lease.shared
        for name in lease.names
    }
    names_to_acquire = set() if ALL_RESOURCES in held_names else set(names) - held_names
    if not names_to_acquire:
        yield
        return
    if not shared and any(
        lease.shared and _names_overlap(lease.names, names_to_acquire)
        for lease in held_leases
    ):
        raise RuntimeError(
            f"this thread shares a lease in {folder}, and would wait for itself"
        )
    lease = _acquire(spark, folder, names_to_acquire, shared, patient)
    token = _HELD_LEASES.set((*_HELD_LEASES.get(), lease))
    try:
        yield
    finally:
        _HELD_LEASES.reset(token)
        lease.release()


def check_held_leases() -> None:
    """Raise ``LeaseLostError`` if any of this thread's leases has expired. Call before modifying shared files."""
    for lease in _HELD_LEASES.get():
        if lease.has_lapsed():
            raise LeaseLostError(f"a lease in {lease.folder} was not renewed in time")


def _names_overlap(names: set[str], other_names: Iterable[str]) -> bool:
    return bool(names.intersection(other_names)) or ALL_RESOURCES in names.union(
        other_names
    )


def _acquire(
    spark: SparkSession, folder: str, names: set[str], shared: bool, patient: bool
) -> _Lease:
    seconds = float(spark.conf.get(LEASE_SECONDS_KEY, str(DEFAULT_LEASE_SECONDS)))
    backoff = _FIRST_WAIT_SECONDS
    with ExitStack() as stack:
        while True:
            lease, acquired = _Lease(spark, folder, names, seconds, shared), False
            try:
                acquired = not lease.has_rival()
            finally:
                if not acquired:
                    lease.release()
            if acquired:
                return lease
            if not patient:
                raise LeaseConflictError(f"another job has a lease in {folder}")
            if backoff == _FIRST_WAIT_SECONDS:
                logger.info("waiting for a lease in %s", folder)
                if not shared:
                    stack.callback(
                        _Lease(
                            spark, folder, names, seconds, shared, waiting=True
                        ).release
                    )
            time.sleep(random.uniform(0, backoff))
            backoff = min(2 * backoff, _LONGEST_WAIT_SECONDS)


class _Lease:
    """A lease stored as a directory whose ``terms`` file lists the leased resources.

    The latest modification time in the directory is the time of the last renewal.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: set[str],
        seconds: float,
        shared: bool,
        waiting: bool = False,
    ):
        self.folder = folder
        self.names = names
        self.shared = shared
        self._queues = shared and not _HELD_LEASES.get()
        self._spark = spark
        self._seconds = seconds
        self._own = ScratchDir(spark, "claim", parent=folder)
        self._renewed = time.monotonic()
        self._released = threading.Event()
        metadata = {
            "names": sorted(names),
            "seconds": seconds,
            "shared": shared,
            "waiting": waiting,
        }
        files.write_text(spark, self._own.path("terms"), json.dumps(metadata))
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)
        self._renewer.start()

    def has_rival(self) -> bool:
        other_leases = [
            name
            for name in files.list_names(self._spark, self.folder)
            if not name.endswith(self._own.id)
        ]
        return any(
            self._yields_to(files.join(self.folder, name)) for name in other_leases
        )

    def has_lapsed(self) -> bool:
        return time.monotonic() - self._renewed >= self._seconds

    def release(self) -> None:
        self._released.set()
        self._renewer.join()
        self._own.remove()

    def _yields_to(self, other_dir: str) -> bool:
        # A lease without metadata is either released or so new that its job's conflict check will find this one.
        metadata_json = files.read_text(self._spark, files.join(other_dir, "terms"))
        if metadata_json is None:
            return False
        metadata = json.loads(metadata_json)
        if metadata.get("waiting") and not self._queues:
            return False
        if (self.shared and metadata.get("shared")) or not _names_overlap(
            self.names, metadata["names"]
        ):
            return False
        now, renewed_at = (
            files.get_last_modified_time(self._spark, path)
            for path in (self._own.path(), other_dir)
        )
        return renewed_at is not None and now - renewed_at <= metadata["seconds"]

    def _keep_renewing(self) -> None:
        while (
            not self._released.wait(self._seconds / _RENEWALS_PER_LEASE)
            and not self.has_lapsed()
        ):
            started_at = time.monotonic()
            try:
                files.touch(self._spark, self._own.path("renewed"))
            except files.StoreError:
                logger.warning(
                    "could not renew a lease in %s", self.folder, exc_info=True
                )
                continue
            if not self.has_lapsed():
                self._renewed = started_at
