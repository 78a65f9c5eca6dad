"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import os
import re
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from graincast.errors import OutputError

PathLike = str | os.PathLike


def join_path(base_path: PathLike, *parts: str) -> str:
    """Append ``parts`` to ``base_path``, which may be a URI."""
    return "/".join([os.fspath(base_path).rstrip("/"), *parts])


def uri_to_literal_glob(uri: str) -> str:
    """Decode a percent-encoded URI and escape glob metacharacters to match only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def list_input_files(df: DataFrame) -> list[str]:
    """Return the URIs of ``df.inputFiles()``, avoiding a JVM round trip per file."""
    uris = getattr(df.sparkSession._jvm, "scala.Predef").genericWrapArray(
        df._jdf.inputFiles()
    )
    return uris.mkString(" ").split()


class Location:
    """A file or directory on a Hadoop file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: PathLike) -> None:
        self._spark = spark
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            os.fspath(path)
        )
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> Location:
        """Create a location from a percent-encoded URI."""
        return cls(spark, unquote(uri))

    def __str__(self) -> str:
        return self.hadoop_path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, join_path(str(self), name))

    @property
    def name(self) -> str:
        """The final path component."""
        return self.hadoop_path.getName()

    @property
    def parent(self) -> Location:
        """The parent directory."""
        qualified_path = self.file_system.makeQualified(self.hadoop_path)
        return Location(self._spark, qualified_path.getParent().toString())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self.file_system.isFile(self.hadoop_path)

    def count_matches(self) -> int:
        """Count the files and directories that match this path as a glob pattern."""
        return len(self.file_system.globStatus(self.hadoop_path) or ())

    def matching_names(self) -> list[str]:
        """Return the sorted names of the files and directories that match this glob."""
        matches = self.file_system.globStatus(self.hadoop_path) or ()
        return sorted(match.getPath().getName() for match in matches)

    def matches_only_files(self) -> bool:
        """Return whether this glob matches files and no non-empty directories."""
        matches = self.file_system.globStatus(self.hadoop_path)
        return (
            bool(matches) and matches[0].isFile() and not (self / "*").count_matches()
        )

    def first_match_starts_with(self, prefix: bytes) -> bool:
        """Return whether the first file matching this glob starts with the bytes ``prefix``."""
        first_path = self.file_system.globStatus(self.hadoop_path)[0].getPath()
        with closing(self.file_system.open(first_path)) as stream:
            return bytes(stream.readNBytes(len(prefix))) == prefix

    def size_and_time(self) -> tuple[int, int]:
        """Return the file size in bytes and the modification time in epoch milliseconds."""
        status = self.file_system.getFileStatus(self.hadoop_path)
        return status.getLen(), status.getModificationTime()

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files at or under the paths matching this glob."""
        paths = (
            match.getPath()
            for match in self.file_system.globStatus(self.hadoop_path) or ()
        )
        return sum(
            self.file_system.getContentSummary(path).getLength() for path in paths
        )

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        with closing(self.file_system.create(self.hadoop_path, False)) as stream:
            stream.write(text.encode())

    def move_to(self, destination: Location) -> None:
        """Move this file or directory to ``destination``, which must not exist."""
        self.file_system.mkdirs(destination.parent.hadoop_path)
        is_available = not destination.exists()
        if not (
            is_available
            and self.file_system.rename(self.hadoop_path, destination.hadoop_path)
        ):
            raise OutputError(
                f"Could not move {self} to {destination}. Is another job writing it?"
            )
