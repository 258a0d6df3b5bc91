"""Read text files as numbered lines: ``file_name``, ``line_no`` (1-based) and ``line``.

Spark's CSV reader does not expose line numbers, which are needed to trace rejected lines and to
break ties by file order. CSV input is therefore read as numbered lines and parsed afterwards.
A location is a text file or directory or, if it ends in ``.parquet``, an archive that already
stores such files as one row per line. File names are paths relative to the location.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from shelfcast.sources.files import Folder
from shelfcast.sources.tables import TEXT_LINES_SCHEMA, stream_parquet

FILE_ORDER = ("file_name", "line_no")
MAX_BROADCAST_SPLITS = 500_000

_STAMP = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def _is_archive(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _relative_file_path(spark: SparkSession, location: str) -> Column:
    """Return a file's path relative to ``location``, or its base name if that is the file itself.

    Spark evaluates this expression for every row, so it uses only simple string functions.
    """
    depth = Folder(spark, re.split(r"[^/]*[*?{[]", location)[0] or ".").depth()
    path = col("_metadata.file_path")
    has_authority = substring_index(path, "/", 2).endswith("/")
    base_path = when(has_authority, substring_index(path, "/", depth + 3)).otherwise(
        substring_index(path, "/", depth + 1)
    )
    relative_path = substr(path.cast("binary"), octet_length(base_path) + 2).cast(
        "string"
    )
    encoded = when(relative_path != "", relative_path).otherwise(
        col("_metadata.file_name")
    )
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def _add_file_metadata(text: DataFrame, location: str) -> DataFrame:
    return text.withColumns(
        {
            "file_name": _relative_file_path(text.sparkSession, location),
            "split": col("_metadata.file_block_start"),
        }
    ).withColumnRenamed("value", "line")


def line_hash() -> Column:
    """Hash a line with its file name and line number. XOR the hashes to get a content checksum."""
    return xxhash64(*FILE_ORDER, "line")


def get_file_fingerprints(spark: SparkSession, location: str) -> set[int]:
    """Return a hash of each file's path, size and modification time, without reading contents.

    The result uses less memory than the file listing Spark keeps to read the same files.
    """
    files_df = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    return {row[0] for row in files_df.selectExpr(_STAMP).collect()}


def read_lines(
    spark: SparkSession,
    location: str,
    staging_dir: str,
    fingerprints: Collection[int] = (),
) -> DataFrame:
    """Read the files at ``location`` as numbered lines; see ``number_lines`` for ``staging_dir``.

    Given ``fingerprints``, only the matching files are read and a ``file_stamp`` column is added.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    is_archive = _is_archive(location)
    lines = (
        reader.schema(TEXT_LINES_SCHEMA).parquet(location)
        if is_archive
        else reader.text(location)
    )
    if fingerprints:
        file_filter = f"{_STAMP} IN ({', '.join(f'{fingerprint}L' for fingerprint in fingerprints)})"
        lines = lines.filter(file_filter).withColumn("file_stamp", expr(_STAMP))
    return (
        lines
        if is_archive
        else number_lines(_add_file_metadata(lines, location), staging_dir)
    )


def stream_lines(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files as they arrive. Pass each micro-batch through ``number_lines``."""
    if _is_archive(location):
        return stream_parquet(spark, location, TEXT_LINES_SCHEMA, files_per_batch)
    reader = spark.readStream.schema("value string")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _add_file_metadata(reader.text(location, recursiveFileLookup=True), location)


def number_lines(lines: DataFrame, staging_dir: str) -> DataFrame:
    """Assign per-file line numbers without forcing a whole file through a single task.

    Lines are numbered within each split, then offset by the line count of the file's earlier
    splits. A second scan might use different split boundaries, so the text is written once to the
    new directory ``staging_dir``, which must exist for as long as the result is used.
    """
    if "line_no" in lines.columns:
        return lines
    spark = lines.sparkSession
    indexed_df = lines.withColumn("counter", monotonically_increasing_id())
    indexed_df.write.parquet(staging_dir)
    staged_df = spark.read.schema(indexed_df.schema).parquet(staging_dir)

    splits_df = staged_df.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("counter").alias("last_counter")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets_df = splits_df.select(
        "file_name", "split", (last_line_no - col("last_counter")).alias("shift")
    )
    if splits_df.count() <= MAX_BROADCAST_SPLITS:
        offsets_df = broadcast(offsets_df)
    return staged_df.join(offsets_df, ["file_name", "split"]).select(
        "file_name",
        (col("counter") + col("shift")).alias("line_no"),
        *lines.drop("file_name", "split").columns,
    )
