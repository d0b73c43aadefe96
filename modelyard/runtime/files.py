"""Utilities for small metadata files on any file system that Spark is configured to access."""

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, rewriting ``s3a://`` to ``s3://`` for non-Hadoop clients."""
        return (
            self._files.makeQualified(self._path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted names of non-hidden entries in ``subdir``, or an empty list if it does not exist."""
        if not self.contains(subdir):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._new_path(self._path, subdir))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def contains(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def date_in_name_order(self) -> None:
        """Set modification times to increase in file name order, one second apart and ending now."""
        now = int(time.time())
        for age_seconds, name in enumerate(reversed(self.names())):
            self._files.setTimes(
                self._new_path(self._path, name), 1000 * (now - age_seconds), -1
            )

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory."""
        target = self._new_path(self._path, new_name)
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        if not self._files.rename(self._new_path(self._path, name), target):
            raise OSError(f"{name} could not be moved to {target.toString()}.")

    def move_contents(self, source: str, target: str) -> None:
        """Move non-hidden entries between subdirectories, recursively merging directories with the same name."""
        existing_names = set(self.names(target))
        for name in self.names(source):
            (self.move_contents if name in existing_names else self.move)(
                f"{source}/{name}", f"{target}/{name}"
            )

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, without overwriting an existing one."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(
                f"Another writer has created {name} in {self._path.toString()}."
            )

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())


def is_writable(spark: SparkSession, path: str) -> bool:
    """Check write access to ``path`` by creating an empty hidden file, which is not cleaned up."""
    try:
        HadoopFolder(spark, path).publish_text(f"_writable-{uuid.uuid4().hex}", "")
    except (Py4JJavaError, PySparkException):
        return False
    return True
