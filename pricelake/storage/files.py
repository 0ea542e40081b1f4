"""File operations for table storage on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage. Names are relative to it, and nothing is ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        root = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(root).toString()

    def _child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether `name` exists, or the directory itself if `name` is omitted."""
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._child(""))

    def subfolders(self, name: str) -> list[str]:
        """Return the sorted relative paths of the immediate subdirectories of `name`."""
        entries = self._fs.listStatus(self._child(name)) if self.exists(name) else []
        folders = [
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        ]
        return [f"{name}/{folder}" for folder in sorted(folders)]

    def bytes_in(self, name: str) -> int:
        """Return the total size in bytes of all files under `name`, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._child(name)).getLength()
            if self.exists(name)
            else 0
        )

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_path = f"_drafts/{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, name)

    def publish(self, staging_path: str, name: str) -> None:
        """Rename a staged file or directory to `name`, which must not already exist."""
        target = self._child(name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._child(staging_path), target):
            raise OSError(f"could not publish {self.path}/{name}")
