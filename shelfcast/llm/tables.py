"""Schemas and readers for the corpus tables, and the holdout splits excluded from training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shelfcast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet using its schema in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def is_toxicity_holdout() -> Column:
    """Flag the third of documents whose labels are held out to evaluate toxicity models."""
    return _fold_id(3).eqNullSafe(1)


def is_language_holdout() -> Column:
    """Flag the quarter of documents held out from language model training."""
    return _fold_id(4).eqNullSafe(2)


def read_toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the toxicity holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_toxicity_holdout())
