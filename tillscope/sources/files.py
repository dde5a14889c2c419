"""Helpers for small marker files on any file system that Spark supports: local, HDFS or an object store."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters such as ``[`` and ``*`` so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder identified by a path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._file_system.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted entry names in the folder or a subfolder, excluding those Spark treats as hidden."""
        entries = (
            self._file_system.listStatus(self._child(subfolder))
            if self.has(subfolder)
            else []
        )
        return sorted(
            name
            for entry in entries
            if not (name := entry.getPath().getName()).startswith(("_", "."))
        )

    def last_name(self, suffix: str) -> str | None:
        """Return the lexicographically last name ending in ``suffix``, or None if there is none."""
        return max(
            (name for name in self.names() if name.endswith(suffix)), default=None
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Fails if it already exists."""
        temp_path = self._hadoop_path(
            self._child(name).getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, self._child(name)):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A folder with a unique random name. It has no other writers, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry, or the whole folder if no name is given."""
        if "/" in name or name == "..":
            raise ValueError(f"{name!r} is not the name of an entry.")
        self._file_system.delete(self._child(name), True)
