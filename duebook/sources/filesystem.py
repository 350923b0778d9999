"""File system helpers for any storage that the Spark session can access (HDFS, S3, local)."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_TABLE_FILE_PREFIXES = ("part-", "_", ".")


class Location:
    """A file or folder path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists. It may be a glob pattern."""
        return bool(self._files.globStatus(self._hadoop_path))

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return other._qualified().startswith(self._qualified())

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self._files.exists(self._hadoop_path):
            return []
        entries = self._files.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def require_replaceable(self) -> None:
        """Raise a ``ValueError`` if the path contains anything other than Spark output files."""
        if unexpected := [
            name
            for name in self.children()
            if not name.startswith(_TABLE_FILE_PREFIXES)
        ]:
            raise ValueError(
                f"Refusing to replace {self.path}, which holds {unexpected[0]!r}."
            )

    def touch(self) -> None:
        """Create an empty file and any missing parent folders."""
        self._files.create(self._hadoop_path).close()

    def read_text(self) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self._files.exists(self._hadoop_path):
            return ""
        with closing(self._files.open(self._hadoop_path)) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, creating any missing parent folders."""
        with closing(self._files.create(self._hadoop_path)) as file:
            file.write(text.encode())

    def parquet_rows(self) -> int:
        """Return the row count from this Parquet file's footer."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(reader.open(self._files.getConf(), self._hadoop_path)) as file:
            return file.getRecordCount()

    def _qualified(self) -> str:
        return self._files.makeQualified(self._hadoop_path).toString().rstrip("/") + "/"


class TemporaryFolder(Location):
    """A new, randomly named folder that is deleted on application exit or by calling ``remove``."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/duebook-{uuid.uuid4().hex}")
        self._files.mkdirs(self._hadoop_path)
        self._files.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._hadoop_path, True)
        self._files.cancelDeleteOnExit(self._hadoop_path)
