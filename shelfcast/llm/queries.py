"""Queries that run each corpus operator on a full table. All take ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size

from shelfcast.llm import tables
from shelfcast.llm.decontamination import flag_contamination
from shelfcast.llm.exact_dedup import exact_duplicates
from shelfcast.llm.jaccard_join import jaccard_join
from shelfcast.llm.language_id import fit_language_model, identify_languages
from shelfcast.llm.packing import plan_packing
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.suffix_dedup import remove_repeated_substrings
from shelfcast.llm.tables import read_corpus_table
from shelfcast.llm.tokenizer import read_vocabulary
from shelfcast.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from shelfcast.llm.url_filter import UrlRule, classify_urls
from shelfcast.llm.warc import extract_page_id, read_warc, write_warc
from shelfcast.sources.files import new_run_folder

SHARDS = 8

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the packing of all documents into sequences of 512 to 8,192 tokens."""
    return plan_packing(
        read_corpus_table(spark, data_dir, "documents"), read_vocabulary()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.75 on 5-word shingles."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document. ``predicted`` uses the default threshold, ``rejected`` the row's own."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return classify_toxicity(
        docs, tables.read_toxicity_training_labels(spark, data_dir)
    ).select(
        "doc_id",
        tables.is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read them back."""
    output_dir = new_run_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        extract_page_id("warc-record-id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("warc-refers-to").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to trees trained on the rule labels."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained on the rows not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = tables.is_language_holdout()
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of nearly equal size in bytes.

    Size-balanced shards are reassigned when the shard count changes, so ``grown_shard`` is null.
    """
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and summarize each document's removed and retained text."""
    deduplicated = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
