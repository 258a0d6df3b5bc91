"""Validate forecast uploads. An upload consists of all files with the same ``uploaded_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_xor,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    format_string,
    isnotnull,
    isnull,
    struct,
    when,
)

from shelfcast.operators.joins import asof_join

TIMESTAMP_CONFLICT_ERROR = (
    "an upload with other content already has this time; send all files with a new one"
)


def validate_uploads(parsed_lines: DataFrame) -> DataFrame:
    """Return one validation result per upload.

    Any invalid line fails the upload, and ``error`` reports the first one. ``content`` is a hash
    of all the upload's file names, line numbers and lines.
    """
    line_error = when(isnotnull("problem"), struct("file_name", "line_no", "problem"))
    file_stats = parsed_lines.groupBy("uploaded_at", "file_name", "problem").agg(
        count("*").alias("lines"),
        count_if(col("line_no") != 1).alias("data_lines"),
        F.min("line_no").alias("line_no"),
        bit_xor("line_hash").alias("content"),
    )
    upload_stats = file_stats.groupBy("uploaded_at").agg(
        count_distinct("file_name").alias("files"),
        F.sum("data_lines").alias("data_lines"),
        F.sum(when(isnotnull("problem"), col("lines")).otherwise(0)).alias("bad_lines"),
        F.min(line_error).alias("fault"),
        bit_xor("content").alias("content"),
    )
    message = format_string(
        "%s, line %d: %s", "fault.file_name", "fault.line_no", "fault.problem"
    )
    return upload_stats.withColumns(
        {
            "success": isnull("fault").cast("int"),
            "error": when(isnotnull("fault"), message),
        }
    ).drop("fault")


def reconcile_with_log(
    validation_results: DataFrame, upload_log: DataFrame
) -> DataFrame:
    """Return results not yet logged, rejecting uploads that reuse a timestamp with new content."""
    logged_hashes = upload_log.groupBy("uploaded_at").agg(
        collect_set("content").alias("logged")
    )
    timestamp_exists = isnotnull("logged")
    return (
        validation_results.join(logged_hashes, "uploaded_at", "left")
        .filter(~timestamp_exists | ~array_contains("logged", col("content")))
        .withColumn(
            "error",
            when(timestamp_exists, TIMESTAMP_CONFLICT_ERROR).otherwise(col("error")),
        )
        .withColumn("success", isnull("error").cast("int"))
        .drop("logged")
    )


def get_valid_uploads(validation_results: DataFrame) -> DataFrame:
    """Return the ``uploaded_at`` of each successful upload."""
    return validation_results.filter(col("success") == 1).select("uploaded_at")


def add_active_upload(validation_results: DataFrame) -> DataFrame:
    """Add ``active_upload``, the latest valid upload as of each row's ``uploaded_at``."""
    return asof_join(
        validation_results,
        "uploaded_at",
        get_valid_uploads(validation_results),
        "active_upload",
    )
