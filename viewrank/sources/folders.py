"""Small-file I/O and directory listings through Spark's Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_hadoop = spark._jvm.org.apache.hadoop.fs.Path
        self.location = self._to_hadoop(self.path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.location)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory called `name`."""
        return self.file_system.exists(self._to_hadoop(self.location, name))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding hidden and metadata files."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self.file_system.open(self._to_hadoop(self.location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising FileExistsError if it already exists."""
        temp_path = self._to_hadoop(self.location, f".{name}.{uuid.uuid4().hex}")
        target_path = self._to_hadoop(self.location, name)
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self.file_system.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")
