"""List directories and read or write small marker files on any file system that Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoragePath:
    """A path on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self, child: str = "") -> bool:
        """Return whether this path, or ``child`` under it, exists."""
        return self._system.exists(self._path.suffix(f"/{child}"))

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def hidden_files(self) -> set[str]:
        """List files at or under names starting with ``_`` or ``.``, for file systems that executors cannot list."""
        paths, glob_prefix = set(), ""
        while len(self._system.globStatus(self._path.suffix(f"{glob_prefix}/*")) or ()):
            for status in self._system.globStatus(
                self._path.suffix(f"{glob_prefix}/[_.]*")
            ):
                file_iter = self._system.listFiles(status.getPath(), True)
                while file_iter.hasNext():
                    paths.add(file_iter.next().getPath().toString())
            glob_prefix += "/*"
        return paths

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a small file, overwriting any existing contents."""
        stream = self._system.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
