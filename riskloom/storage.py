"""Helpers for small files and directories on any file system the Spark session can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        statuses = self._files.globStatus(self._path)
        if not statuses:
            return []
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return sorted(
            jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, content: str) -> None:
        stream = self._files.create(self._path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def move_to(self, target: str) -> None:
        """Rename this path. Raise ``OSError`` if the target exists or the rename fails."""
        target_path = HadoopPath(self._spark, target)
        if target_path.exists() or not self._files.rename(
            self._path, target_path._path
        ):
            raise OSError(f"Could not move {self._path.toString()} to {target}")

    def discard(self) -> None:
        """Delete a directory recursively. Only use this on directories the running job created."""
        self._files.delete(self._path, True)
