"""Leases that keep two runs of a job from working on the same tables at once."""

from __future__ import annotations

import threading
import time
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession


class LeaseLost(RuntimeError):
    """The lease expired before its holder renewed it, so another run may have begun."""


class Lease:
    """The right to run a job, held by one run at a time and renewed while it works.

    Each run has a file of its own in ``folder``, whose age says whether the run
    still works. A run that finds no file younger than ``seconds`` adds its own,
    waits a moment and looks again: of runs that came at the same time, the one
    with the first name goes on and the others step back. This works on every
    store that lists files as soon as they are written, as long as clocks differ
    by much less than ``seconds``.

    A run that was killed holds up the next one until its lease expires. A
    holder that could not renew in time must stop: ``require`` raises
    ``LeaseLost`` from then on.
    """

    def __init__(self, spark: SparkSession, folder: str, seconds: float = 60) -> None:
        self.folder, self.seconds = folder, seconds
        # Time for adding a file, and for the files of others to show.
        self.moment = seconds / 60
        paths = spark._jvm.org.apache.hadoop.fs.Path
        self._name = uuid.uuid4().hex
        self._folder, self._file = paths(folder), paths(f"{folder}/{self._name}")
        self._store = self._folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        self._store.mkdirs(self._folder)
        self._ended = threading.Event()

    def _working(self) -> list[str]:
        """The names of the runs whose files are young enough."""
        since = (time.time() - self.seconds) * 1000
        return [f.getPath().getName() for f in self._store.listStatus(self._folder) if f.getModificationTime() > since]

    def _claim(self) -> bool:
        self._renewed = time.monotonic()
        if self._working():
            return False
        self._store.create(self._file, True).close()
        # A file that took longer may have come after another run's second look.
        if time.monotonic() - self._renewed < self.moment:
            time.sleep(self.moment)
            if min(self._working(), default=None) == self._name:
                return True
        self._store.delete(self._file, False)
        return False

    def _keep(self) -> None:
        while not self._ended.wait(self.seconds / 6):
            begun = time.monotonic()
            if begun - self._renewed >= self.seconds:
                return
            try:
                self._store.create(self._file, True).close()
            except Py4JError:
                continue  # The store may answer next time; until then the lease grows older.
            self._renewed = begun

    def require(self) -> None:
        """Raises ``LeaseLost`` unless the lease still holds."""
        if self._ended.is_set() or time.monotonic() - self._renewed >= self.seconds:
            raise LeaseLost(f"the lease in {self.folder} was not renewed for {self.seconds} seconds")

    def __enter__(self) -> Lease:
        while not self._claim():
            time.sleep(min(1, self.seconds / 6))
        self._keeper = threading.Thread(target=self._keep, daemon=True)
        self._keeper.start()
        return self

    def __exit__(self, *error) -> None:
        self._ended.set()
        self._keeper.join()
        self._store.delete(self._file, False)
