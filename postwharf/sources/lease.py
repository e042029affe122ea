"""File-based lease that limits a checkpoint to one stream at a time, across sessions, processes and machines.

Each contender creates its own lease file in a folder next to the checkpoint, then checks for competing files.
The holder rewrites its file every few seconds as a heartbeat and deletes it on release. A crashed holder's file goes
stale and is ignored. This requires no atomic file system operations, only roughly synchronized clocks.
"""

import random
import time
import uuid
from collections.abc import Callable
from contextlib import suppress
from threading import Thread

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from postwharf.sources import files

STALE_AFTER_SECONDS = 30

_HEARTBEATS_PER_LEASE = 6
_MAX_ATTEMPTS = 3

_heartbeats: dict[str, tuple[StreamingQuery, Thread]] = {}


class StreamRunning(RuntimeError):
    """Raised when another stream holds the checkpoint's lease."""


def get_lease_folder(checkpoint: str) -> str:
    """Return the folder that holds the checkpoint's lease files."""
    return checkpoint.rstrip("/") + ".lease"


def start_with_lease(
    spark: SparkSession, checkpoint: str, start: Callable[[], StreamingQuery]
) -> StreamingQuery:
    """Acquire the checkpoint's lease, call ``start`` and hold the lease until the query terminates.

    Raises ``StreamRunning`` if the lease cannot be acquired.
    """
    await_lease_release(checkpoint)
    lease = _Lease(spark, get_lease_folder(checkpoint))
    if not lease.acquire():
        raise StreamRunning(f"A stream is running on {checkpoint}.")
    try:
        query = start()
    except BaseException:
        lease.release()
        raise
    heartbeat = Thread(target=lease.hold, args=[query], daemon=True)
    heartbeat.start()
    _heartbeats[checkpoint] = query, heartbeat
    return query


def await_lease_release(checkpoint: str) -> None:
    """If this process's query on the checkpoint has terminated, wait until its lease is released."""
    query, heartbeat = _heartbeats.get(checkpoint, (None, None))
    if query and not query.isActive:
        heartbeat.join()
        _heartbeats.pop(checkpoint, None)


class _Lease:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._file_system, self._folder = files.resolve_path(
            spark, files.make_folder(spark, folder)
        )
        _, self._claim = files.resolve_path(spark, files.join(folder, uuid.uuid4().hex))
        self._renewed_at = 0.0

    def acquire(self) -> bool:
        """Try to acquire the lease. Simultaneous contenders back off and retry after a random delay."""
        for _ in range(_MAX_ATTEMPTS):
            if self._has_rival():
                return False
            self._renew()
            if not self._has_rival():
                return True
            self.release()
            time.sleep(random.random())
        return False

    def hold(self, query: StreamingQuery) -> None:
        """Renew the lease while the query runs. Stop the query if the lease expired and another holder took over."""
        with suppress(StreamingQueryException):
            while not query.awaitTermination(
                STALE_AFTER_SECONDS / _HEARTBEATS_PER_LEASE
            ):
                with suppress(Py4JJavaError):
                    if (
                        time.time() - self._renewed_at > STALE_AFTER_SECONDS
                        and self._has_rival()
                    ):
                        query.stop()
                    else:
                        self._renew()
        self.release()

    def release(self) -> None:
        self._file_system.delete(self._claim, False)

    def _renew(self) -> None:
        self._file_system.create(self._claim, True).close()
        self._renewed_at = time.time()

    def _has_rival(self) -> bool:
        stale_cutoff_ms = 1000 * (time.time() - STALE_AFTER_SECONDS)
        lease_files = self._file_system.listStatus(self._folder)
        competing_files = (
            status
            for status in lease_files
            if status.getPath().getName() != self._claim.getName()
        )
        return any(
            status.getModificationTime() > stale_cutoff_ms for status in competing_files
        )
