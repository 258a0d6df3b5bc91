"""File and directory utilities for the cluster's shared file system."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh location for one run's tables, inside the cluster's ``spark.checkpoint.dir``.

    Only a session whose tasks run in this very process may go without that setting: executors
    elsewhere could not see a temporary folder of this machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{tempfile.mkdtemp(prefix='shelfcast-')}/{prefix}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a ``new_run_folder`` path for temporary tables and delete it on exit."""
    location = new_run_folder(spark, prefix)
    try:
        yield location
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def fingerprint(
    spark: SparkSession, location: str | list[str], *settings: object
) -> str:
    """Hash ``settings`` with the paths, sizes and modification times of the files at ``location``.

    File contents are not read. Jobs compare the hash with the one stored by a completed stage.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    summary_df = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    )
    return hashlib.sha256(repr((*summary_df.first(), *settings)).encode()).hexdigest()


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Never deletes files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path_class(self.location).getFileSystem(hadoop_conf)

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def create(self) -> str:
        """Create the directory if it does not exist and return its fully qualified URI."""
        self._system.mkdirs(self._path(""))
        return self._system.makeQualified(self._path("")).toString()

    def depth(self) -> int:
        """Return the number of components in the directory's absolute path."""
        return self._system.makeQualified(self._path("")).depth()

    def has(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern))
        return [status.getPath().getName() for status in statuses or ()]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of ``names(pattern)`` without fetching the others from the JVM."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path(name)
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{self.location}/{name} was created by another writer"
            )
