"""Versioned output tables with atomic commits.

``mode("overwrite")`` deletes the old files before the new ones exist, so a concurrent read or a
crash can expose a partial table. Here each change is written to a new directory, then committed by
a numbered manifest that lists the table's directories. Readers use the latest manifest, failed
writes are never visible, and earlier versions stay readable. Only one job may write at a time.

Appended directories are compacted in tiers: eight at one level merge into one at the next. This
keeps the number of directories per partition small and limits write amplification.
"""

from __future__ import annotations

import bisect
import itertools
import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, to_date, xxhash64
from pyspark.sql.types import StructType

from shelfcast.execution import cached, empty_dataframe
from shelfcast.functions.dates import month_start
from shelfcast.sources.files import Folder

_PARTITION = "part"
_FOLDERS_PER_MERGE = 8


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with the write and read options needed to round-trip data."""

    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


@dataclass(frozen=True)
class Partitioning:
    """A non-null partition expression. ``gather`` adds a rebalance shuffle to write fewer files."""

    value: Column
    gather: bool = False


def partition_by_month(column: str, gather: bool = True) -> Partitioning:
    """Partition by month, for time series tables where most changes affect recent months."""
    return Partitioning(month_start(to_date(column)), gather)


def partition_by_hash(column: str, buckets: int = 32) -> Partitioning:
    """Partition into hash buckets, for tables looked up by an ID that is unrelated to time."""
    return Partitioning(pmod(xxhash64(column), lit(buckets)), gather=True)


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 means the table has never been written."""

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)


def _version_metadata_path(number: int) -> str:
    return f"versions/{number:010d}.json"


class VersionedTable:
    """A versioned table at ``location``. A write's JSON ``properties`` commit with its data."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partitioning: Partitioning | None = None,
        file_format: FileFormat = PARQUET,
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, location)
        self._partitioning = partitioning
        self._format = file_format

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, by default the latest."""
        number = number or self._latest_number()
        return (
            Version(**json.loads(self._root.read_text(_version_metadata_path(number))))
            if number
            else Version()
        )

    def _latest_number(self) -> int:
        """Binary-search for the latest version. Numbers are contiguous, so no listing is needed."""
        upper_bound = next(
            2**n
            for n in itertools.count()
            if not self._root.has(_version_metadata_path(2**n))
        )
        return bisect.bisect(
            range(1, upper_bound),
            False,
            key=lambda n: not self._root.has(_version_metadata_path(n)),
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._root.has(_version_metadata_path(1))

    def paths(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> list[str]:
        """Return the table's data directories, for use by external readers."""
        return [
            f"{self._root.location}/{folder}"
            for partition, folders in (version or self.version()).folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def superseded(self) -> list[str]:
        """Return directories not referenced by the latest version, for a retention job to expire."""
        referenced = {
            name.split("/")[1]
            for names in self.version().folders.values()
            for name in names
        }
        unreferenced = (
            name for name in self._root.names("data/*") if name not in referenced
        )
        return [f"{self._root.location}/data/{name}" for name in unreferenced]

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a snapshot, by default the latest. Later writes do not affect the result."""
        version = version or self.version()
        if not version.number:
            raise FileNotFoundError(
                f"no table has been written at {self._root.location}"
            )
        schema = StructType.fromJson(version.schema)
        paths = self.paths(partitions, version)
        if not paths:
            return empty_dataframe(self._spark, schema)
        return self._spark.read.load(
            paths, self._format.name, schema, **self._format.read_options
        )

    def read_months_from(self, day: date | str) -> DataFrame:
        """Read a ``partition_by_month`` table from the month of a date or ISO timestamp onward."""
        version = self.version()
        start_month = str(day)[: len("yyyy-mm")]
        return self.read(
            [name for name in version.folders if name >= start_month], version
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        partition_col = (
            self._partitioning.value.cast("string") if self._partitioning else lit("")
        )
        return {row[0] for row in rows.select(partition_col).distinct().collect()}

    def replace(self, rows: DataFrame, **properties: object) -> DataFrame:
        """Overwrite the table with ``rows`` and return the committed data."""
        base_version = self.version()
        return self.read(version=self._commit(base_version, {}, rows, properties))

    def replace_partitions(
        self, partitions: Collection[str], rows: DataFrame, **properties: object
    ) -> None:
        """Atomically drop ``partitions`` and append ``rows``."""
        base_version = self.version()
        retained_folders = {
            name: folders
            for name, folders in base_version.folders.items()
            if name not in partitions
        }
        self._merge_folders(
            self._commit(base_version, retained_folders, rows, properties)
        )

    def append(self, rows: DataFrame, **properties: object) -> None:
        """Append ``rows``, creating the table if it does not exist."""
        self.replace_partitions((), rows, **properties)

    def append_new(self, rows: DataFrame, keys: Sequence[str], at: str) -> None:
        """Append only the rows whose keys are not already in the table.

        Rows with equal keys must share the timestamp ``at``, so only that time range is scanned.
        """
        if not self.exists():
            return self.append(rows)
        with cached(rows):
            in_range = col(at).between(
                rows.agg(F.min(at)).scalar(), rows.agg(F.max(at)).scalar()
            )
            existing_df = self.read(self.partitions_of(rows)).filter(in_range)
            self.append(
                rows.join(existing_df, list(keys), "left_anti").select(*rows.columns)
            )

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_aggs: Sequence[Column] = (),
        **properties: object,
    ) -> None:
        """Insert rows with new keys and update the rest. ``updates_df`` must be unique on ``keys``.

        An update replaces the existing row, unless ``merge_aggs`` gives aggregates to combine them.
        Only partitions with updated rows are rewritten; the others are only appended to.
        """
        if not self.exists():
            return self.append(updates_df, **properties)
        keys = list(keys)
        with cached(updates_df):
            candidates_df = self.read(self.partitions_of(updates_df))
            stale_partitions = self.partitions_of(
                candidates_df.join(updates_df, keys, "left_semi")
            )
            existing_df = self.read(stale_partitions)
            if merge_aggs:
                merged_df = (
                    existing_df.unionByName(updates_df).groupBy(*keys).agg(*merge_aggs)
                )
            else:
                merged_df = existing_df.join(updates_df, keys, "left_anti").unionByName(
                    updates_df
                )
            self.replace_partitions(
                stale_partitions, merged_df.select(*existing_df.columns), **properties
            )

    def ensure(
        self,
        source: str | None,
        build_fn: Callable[[], DataFrame],
        **properties: object,
    ) -> DataFrame:
        """Return the table's data, rebuilding it unless it matches the ``source`` fingerprint.

        Without a ``source``, freshness cannot be checked, so the table is always rebuilt.
        """
        version = self.version()
        if source and version.properties.get("source") == source:
            return self.read(version=version)
        return self.replace(build_fn(), source=source, **properties)

    def _merge_folders(self, base_version: Version, level: int = 0) -> None:
        to_compact = {}
        retained_folders = dict(base_version.folders)
        for partition, folders in base_version.folders.items():
            level_folders = [
                folder for folder in folders if folder.startswith(f"data/{level}-")
            ]
            if len(level_folders) >= _FOLDERS_PER_MERGE:
                to_compact[partition], retained_folders[partition] = level_folders, [
                    f for f in folders if f not in level_folders
                ]
        if to_compact:
            rows = self.read(
                version=Version(base_version.number, base_version.schema, to_compact)
            )
            compacted_version = self._commit(
                base_version, retained_folders, rows, base_version.properties, level + 1
            )
            self._merge_folders(compacted_version, level + 1)

    def _commit(
        self,
        base_version: Version,
        retained_folders: dict,
        rows: DataFrame,
        properties: dict,
        level: int = 0,
    ) -> Version:
        folders = {
            partition: list(paths) for partition, paths in retained_folders.items()
        }
        for partition, folder in self._write(rows, level).items():
            folders.setdefault(partition, []).append(folder)
        version = Version(
            base_version.number + 1, rows.schema.jsonValue(), folders, properties
        )
        self._root.create_text(
            _version_metadata_path(version.number), json.dumps(asdict(version))
        )
        return version

    def _write(self, rows: DataFrame, level: int) -> dict[str, str]:
        """Write ``rows`` to a new directory and return the relative path of each partition."""
        folder = f"data/{level}-{uuid.uuid4().hex}"
        if self._partitioning:
            rows = rows.withColumn(_PARTITION, self._partitioning.value.cast("string"))
            if self._partitioning.gather:
                rows = rows.hint("rebalance", _PARTITION)
        rows.write.options(**self._format.write_options).save(
            f"{self._root.location}/{folder}",
            format=self._format.name,
            partitionBy=_PARTITION if self._partitioning else None,
        )
        if not self._partitioning:
            return {"": folder}
        partition_dirs = self._root.names(f"{folder}/{_PARTITION}=*")
        return {
            unquote(name.partition("=")[2]): f"{folder}/{name}"
            for name in partition_dirs
        }
