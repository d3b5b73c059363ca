"""File operations outside the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._path.getFileSystem(self._settings)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as reported by Spark's file sources."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def pattern(self) -> str:
        """Return the fully qualified path with glob metacharacters escaped."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.qualified())

    def matching(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        statuses = self._system.globStatus(
            self._jvm.org.apache.hadoop.fs.Path(f"{self.pattern()}/{pattern}")
        )
        return [status.getPath().toString() for status in statuses or ()]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def n_row_groups(self) -> int:
        """Return the number of row groups in this Parquet file."""
        parquet = self._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromPath(self._path, self._settings)
        )
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def create_temporary(self) -> None:
        """Create a new directory at this path and mark it for deletion on application exit."""
        if self.exists() or not self._system.mkdirs(self._path):
            raise FileExistsError(f"{self.qualified()} can't be made as a new folder.")
        self._system.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(
                f"Another job has written {self.qualified()} in the meantime."
            )


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())


def resolve_filesystem_in_task(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a ``Location`` URI to a PyArrow file system and path for Python workers, which have no JVM access."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
