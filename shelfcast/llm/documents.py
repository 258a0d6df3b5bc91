"""Helpers to select operator inputs from a document table and filter it by operator results."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfcast.execution import session_setting, repartition_by_keys


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null texts with ``""``."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Partition and deduplicate ``select_texts_with_id`` by id, keeping the greatest text."""
    grouped = repartition_by_keys(select_texts_with_id(docs), "doc_id").groupBy(
        "doc_id"
    )
    return grouped.agg(F.max("text").alias("text"))


def limit_arrow_batch_size(
    docs: DataFrame, max_bytes: int = 2 << 20
) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about ``max_bytes``.

    An executor holds several off-heap copies of a batch, and Spark's default is 64 MB.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    return session_setting(docs.sparkSession, key, str(max_bytes))


def _join_on_doc_id(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    ids = other.select(col("doc_id").alias("other_id"))
    return docs.join(ids, docs["doc_id"] == ids["other_id"], how)


def select_unique_docs(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``doc_id`` in ``selected_ids``, preserving all columns."""
    return _join_on_doc_id(docs, selected_ids, "left_semi").dropDuplicates(["doc_id"])


def exclude_docs(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is non-null and not in ``excluded_ids``."""
    return _join_on_doc_id(docs, excluded_ids, "left_anti").filter(
        col("doc_id").isNotNull()
    )
