"""Helpers for small sidecar files, such as commit files and reports, on any file system that Spark can write to."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, identical for equivalent paths."""
        return self._file_system.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._file_system.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        if not self._file_system.exists(self._root):
            return []
        # Fetch the listing as a single string to avoid a Py4J round trip per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._file_system.listStatus(self._root)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing file."""
        stream = self._file_system.create(self._entry(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        if self.has(name) or not self._file_system.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(
                f"Could not publish {self._entry(name).toString()}; is another run writing here?"
            )

    def _entry(self, name: str):
        return self._new_path(self._root, name)


def reserve_output_path(spark: SparkSession, path: str) -> str:
    """Reserve `path` for a job's output and return the save mode. Only tables written by a job are ever overwritten.

    Ownership is recorded in a hidden marker file next to the table. The marker is created before the first write,
    so it also covers partial output from an interrupted write.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    parent_dir = HadoopDirectory(spark, parent + separator or ".")
    marker_name = f".{name}.recurra"
    exists = parent_dir.has(name)
    if not parent_dir.has(marker_name):
        if exists:
            raise FileExistsError(
                f"{path} was not written by a job and won't be replaced; choose another folder."
            )
        parent_dir.write_text(marker_name, "")
    return "overwrite" if exists else "errorifexists"


def list_file_metadata(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the `path`, `length` and `modified` time of the files at `paths` without opening them."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return listing.select(
        "path", "length", F.unix_millis("modificationTime").alias("modified")
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
