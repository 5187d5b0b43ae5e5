"""Utilities for small files and directories on any file system accessible to Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def address(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically; raise ``FileExistsError`` if it already exists."""
        staging_path = self._child(f".{uuid.uuid4().hex}.draft")
        target = self._child(name)
        stream = self._files.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(staging_path, target):
            raise FileExistsError(target.toString())

    @contextmanager
    def superseding(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path that replaces the entry ``name`` when the block succeeds.

        The previous entry is archived in the hidden ``_superseded`` directory, which readers skip.
        """
        version = uuid.uuid4().hex
        staging_path = self._child(f"_draft-{version}")
        target = self._child(name)
        yield staging_path.toString()
        if self._files.exists(target):
            self._files.mkdirs(self._child(SUPERSEDED))
            self._files.rename(
                target, self._child(f"{SUPERSEDED}/{name}.before-{version}")
            )
        if self._files.exists(target) or not self._files.rename(staging_path, target):
            raise FileExistsError(target.toString())


class TemporaryFolder(Folder):
    """A new, uniquely named directory that is deleted on ``discard`` or application exit.

    This is the only kind of directory that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/chartloom-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Recursively delete the directory and its contents."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
