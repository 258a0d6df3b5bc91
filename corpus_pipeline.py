"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and the benchmark. All but the last return the filtered documents with all their columns.

The first stage drops rows with a null ``doc_id``. Null and blank texts count as duplicates of one
another, so only one is kept, and repeated rows are deduplicated. Every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.llm.packing import plan_packing
from shelfcast.llm.tables import read_corpus_table, read_toxicity_training_labels
from shelfcast.llm.tokenizer import read_vocabulary
from shelfcast.llm.toxicity import drop_toxic
from shelfcast.sources.staging import scratch_tables, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold for their language."""
    return drop_toxic(docs, read_toxicity_training_labels(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (linked by Jaccard similarity >= 0.75)."""
    return drop_near_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in the training sequences."""
    return plan_packing(docs, read_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "corpus-stages") as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "corpus")
