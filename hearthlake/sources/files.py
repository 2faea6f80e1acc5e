"""Journal and lock files stored alongside a table, on any file system Spark is configured for."""

import json
import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from copy import copy

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

HEARTBEAT_SECONDS = 20
LEASE_SECONDS = 180
# Longer than the lease duration, so a restart can wait for a crashed run's lease to expire.
LOCK_WAIT_SECONDS = 600

_held_leases: ContextVar[tuple["Lease", ...]] = ContextVar("held_leases", default=())


class TableLocked(RuntimeError):
    """Raised when another run holds the table's writer lock."""


class LeaseLost(RuntimeError):
    """Raised when this run's lease has expired and another run may have acquired the lock."""


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._new_path = self._java_class("org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)
        self.location: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        # Reuse the parent's FileSystem handle; looking it up takes a dozen JVM calls.
        child = copy(self)
        child._path = self._new_path(f"{self.location}/{name}")
        child.location = child._path.toString()
        return child

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def names(self) -> list[str]:
        """List the directory's entry names in sorted order."""
        if not self._fs.exists(self._path):
            return []
        statuses = self._fs.listStatus(self._path)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to avoid several Py4J round trips per entry.
        listing = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def data_files(self) -> list[str]:
        """List entry names, excluding the hidden files that Spark ignores."""
        return [name for name in self.names() if name[0] not in "._"]

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in seconds, by the storage system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._fs.listStatus(self._path)
        }

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not publish {self.location}/{name}")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Yield a unique subdirectory path and delete it recursively on exit."""
        child = self._child(f"step-{uuid.uuid4().hex}")
        try:
            yield child.toString()
        finally:
            self._fs.delete(child, True)


class Lease:
    """A uniquely named marker file, renewed by a heartbeat thread while the context is active.

    A lease that goes `LEASE_SECONDS` without renewal expires permanently: its marker is deleted,
    the Spark jobs started under it are cancelled, and `confirm` raises `LeaseLost`.
    """

    def __init__(self, lease_dir: Folder):
        self.claims = lease_dir
        self.name = uuid.uuid4().hex
        self._marker = lease_dir._child(self.name)
        self._ended = threading.Event()
        self._renewing = threading.Lock()
        self._heartbeat = threading.Thread(target=self._keep_fresh, daemon=True)

    def __enter__(self) -> "Lease":
        self.claims._fs.create(self._marker).close()
        self.claims.spark.sparkContext.addJobTag(self.name)
        self._heartbeat.start()
        return self

    def __exit__(self, *_) -> None:
        self._ended.set()
        self._heartbeat.join()
        self.claims.spark.sparkContext.removeJobTag(self.name)
        self.claims._fs.delete(self._marker, False)

    def confirm(self) -> None:
        """Renew the lease for another `LEASE_SECONDS`, or raise `LeaseLost`."""
        fs = self.claims._fs
        with self._renewing:
            if not self._ended.is_set() and fs.exists(self._marker):
                # Other writers use the storage clock, which can only be read by writing a file.
                last_renewed_ms = fs.getFileStatus(self._marker).getModificationTime()
                fs.create(self._marker).close()
                now_ms = fs.getFileStatus(self._marker).getModificationTime()
                if now_ms - last_renewed_ms <= 1000 * LEASE_SECONDS:
                    return
            self._ended.set()
            fs.delete(self._marker, False)
        self.claims.spark.sparkContext.cancelJobsWithTag(self.name)
        raise LeaseLost(f"the claim in {self.claims.location} has lapsed")

    def _keep_fresh(self) -> None:
        while not self._ended.wait(HEARTBEAT_SECONDS):
            # Failed heartbeats are retried; if too many fail, the next `confirm` detects expiry.
            with suppress(Py4JJavaError, LeaseLost):
                self.confirm()


def confirm_leases() -> None:
    """Renew all held leases, raising `LeaseLost` if any has expired. Call before committing."""
    for lease in _held_leases.get():
        lease.confirm()


class Journal:
    """An append-only log of small JSON state snapshots. The highest-numbered file is current."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def _entries(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".json")]

    def latest(self) -> dict:
        """Return the current state, or an empty dict if there are no entries."""
        entries = self._entries()
        return json.loads(self._folder.read_text(entries[-1])) if entries else {}

    def append(self, state: dict) -> None:
        """Write `state` as the next version. Date values are serialized as ISO strings."""
        confirm_leases()
        entries = self._entries()
        version = int(entries[-1].removesuffix(".json")) + 1 if entries else 1
        self._folder.publish_text(
            f"{version:010d}.json", json.dumps(state, default=str)
        )


@contextmanager
def writer_lock(
    table: Folder, wait_seconds: float = LOCK_WAIT_SECONDS
) -> Iterator[None]:
    """Hold an exclusive, reentrant writer lock on the table.

    Each writer creates a lease before checking for others, so if two start concurrently, at least
    one sees the other and backs off. This only requires consistent listings, which object stores
    also provide. A crashed run's lease expires after `LEASE_SECONDS`; if the run had only
    stalled, its next commit raises `LeaseLost`.
    """
    lease_dir = table / "_writers"
    if any(lease.claims.location == lease_dir.location for lease in _held_leases.get()):
        yield
        return
    deadline = time.monotonic() + wait_seconds
    while True:
        with Lease(lease_dir) as own_lease:
            lease_mtimes = lease_dir.modification_times()
            now = lease_mtimes.pop(own_lease.name)
            if all(now - mtime > LEASE_SECONDS for mtime in lease_mtimes.values()):
                token = _held_leases.set((*_held_leases.get(), own_lease))
                try:
                    yield
                finally:
                    _held_leases.reset(token)
                return
        if time.monotonic() >= deadline:
            raise TableLocked(f"another run is writing {table.location}")
        time.sleep(random.uniform(0.1, 1.0))
