"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop
        self._location = self._hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI. The catalog resolves relative paths against its warehouse directory."""
        return self._files.makeQualified(self._location).toString()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._location)

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def write_note(self, name: str, text: str = "") -> None:
        """Write a small text file atomically by renaming a temporary file."""
        temp_path = self._entry(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._entry(name)):
            raise OSError(f"Could not write {self.path}/{name}")

    def read_note(self, name: str) -> str:
        """Read a small text file, such as one written by :meth:`write_note`."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make(self) -> None:
        """Create the directory, failing if it already exists."""
        if self._files.exists(self._location) or not self._files.mkdirs(self._location):
            raise FileExistsError(f"Could not create {self.path} as a new folder")
        self._made_here = True

    def make_temporary(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        self.make()
        self._files.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the directory recursively. Only the instance that created it may delete it."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not created by this run")
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)

    def _entry(self, name: str):
        return self._hadoop.fs.Path(self._location, name)
