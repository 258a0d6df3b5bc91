"""Detect benchmark items in training documents, using only built-in Spark functions.

Documents are fingerprinted in windows sized to the items. A multi-index Hamming search finds
candidate windows near an item's, and each candidate is verified by the exact weighted fraction of
the item's shingles that it contains.

Fingerprinting every position at every item length would cost dozens of windows per word. Instead,
document windows start at every fourth word and item windows at every word. From a fixed set of
window lengths, each item uses the longest that fit, at any alignment, into the whole item and into
half of it. A copy with an unchanged half of twelve words or more therefore always has a window at
distance 0. A copy that was edited throughout is found if a window stays within the Hamming radius.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.execution import bloom_filtered_joins, disable_broadcast, empty_dataframe
from shelfcast.llm.documents import (
    select_texts_with_id,
    deduplicate_texts_by_id,
    exclude_docs,
)
from shelfcast.llm.simhash import window_fingerprints, join_within_hamming_radius
from shelfcast.llm.skew import salted_left_join, with_group_totals
from shelfcast.sources.staging import Materializer, scratch_tables, materialize

# Maximum stride in words between document windows, and the allowed window lengths in strides.
MAX_STEP = 4
WINDOW_LENGTH_STEPS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192)

_MIN_HALF_WORDS = 12
_LEAKS_SCHEMA = "doc_id long, item_id long, first_word int, similarity double"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Similarity threshold and candidate search settings for leak detection.

    By default the index has about 2,000 rows per item. For a benchmark of many thousands of items,
    ``radius=1, blocks=2`` makes it 32 times smaller and still finds every unchanged half.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 7
    blocks: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 2:
            raise ValueError("a shingle needs two words or more")


def _words(text_col: str) -> Column:
    """Tokenise into runs of letters, marks and digits, ignoring case, punctuation and layout."""
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingles(words: Column, size: int) -> Column:
    starts = sequence(lit(1), greatest(F.size(words) - size + 1, lit(1)))
    shingles = transform(
        starts, lambda start: array_join(F.slice(words, start, size), " ")
    )
    return array_distinct(shingles)


def _prepare_benchmark_items(
    benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    items = benchmark.filter(col("item_id").isNotNull())
    items = items.groupBy(col("item_id").cast("long").alias("item_id"))
    items = items.agg(F.max("text").alias("text")).select(
        "item_id", _words("text").alias("words")
    )
    return items.filter(F.size("words") >= config.shingle_words)


def _idf_weighted_shingles(
    items: DataFrame, n_items: int, config: LeakSearchConfig
) -> DataFrame:
    """Return each item's shingles with IDF weights, which down-weight shared templates."""
    shingle = explode(_shingles(col("words"), config.shingle_words)).alias("shingle")
    item_shingles = items.select(
        "item_id", F.size("words").alias("item_words"), shingle
    )
    item_shingles = with_group_totals(
        item_shingles, ["shingle"], "item_id", holders=(F.sum, lit(1))
    )
    weight = (
        F.round(1000 * log1p(n_items / col("holders"))).cast("long").alias("weight")
    )
    return item_shingles.groupBy("item_id", "item_words").agg(
        collect_list(struct("shingle", weight)).alias("weighted"),
        F.sum(weight).alias("item_weight"),
    )


def _distinct_window_lengths(df: DataFrame, length_col: str) -> list[int]:
    """Collect the distinct window lengths in use, in ascending order."""
    return sorted(row[0] for row in df.select(length_col).distinct().collect())


def _item_windows(items: DataFrame, step: int) -> DataFrame:
    """Fingerprint each item's windows at its selected lengths, at every word ``offset``."""
    allowed_lengths = lit([steps * step for steps in WINDOW_LENGTH_STEPS])
    n_words = F.size("words")
    half_words = least(
        n_words, greatest(floor((n_words - 1) / 2), lit(_MIN_HALF_WORDS))
    )

    def max_window_length(word_count: Column) -> Column:
        return array_max(
            F.filter(allowed_lengths, lambda length: length + step <= word_count)
        )

    item_lengths = array_distinct(
        array(max_window_length(n_words), max_window_length(half_words))
    )
    shifted = (
        items.withColumn("own_length", explode(item_lengths))
        .withColumn("shift", explode(lit(list(range(step)))))
        .withColumn("words", F.slice("words", col("shift") + 1, F.size("words")))
    )
    lengths = _distinct_window_lengths(shifted, "own_length")
    windows = window_fingerprints(shifted, step, lengths).filter("length = own_length")
    offset = (col("start") + col("shift")).alias("offset")
    return windows.select("item_id", offset, "length", "fingerprint")


def _find_candidates(
    texts: DataFrame, item_windows: DataFrame, step: int, config: LeakSearchConfig
) -> DataFrame:
    """Return candidate document-item pairs and start positions, by matching window fingerprints."""
    tokenised = texts.select("doc_id", _words("text").alias("words"))
    doc_windows = window_fingerprints(
        tokenised, step, _distinct_window_lengths(item_windows, "length")
    )
    matches = join_within_hamming_radius(
        doc_windows, item_windows, config.radius, config.blocks
    ).drop("fingerprint")
    matches = matches.join(
        item_windows.withColumnRenamed("fingerprint", "near"), ["length", "near"]
    )
    first_word = greatest(col("start") - col("offset"), lit(0)).alias("first_word")
    return matches.select("doc_id", "item_id", first_word).distinct()


def _score_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    item_shingles: DataFrame,
    config: LeakSearchConfig,
    store: Materializer,
) -> DataFrame:
    """Score each candidate by the weighted fraction of the item's shingles found in its passage.

    The passage is as long as the item, plus a one-shingle margin on both sides to allow for
    inserted or deleted words.

    A Bloom filter keeps texts without a candidate out of the shuffle. Spark builds it only from a
    filtered scan, so candidates are materialised per document, and ``inline`` lets Spark infer the
    scan filter.
    """
    margin = config.shingle_words
    with_lengths = salted_left_join(
        candidates, item_shingles.select("item_id", "item_words"), "item_id", "doc_id"
    )
    positions = collect_list(struct("item_id", "first_word", "item_words")).alias(
        "places"
    )
    candidates_by_doc = store(with_lengths.groupBy("doc_id").agg(positions))
    candidate_docs = disable_broadcast(candidates_by_doc).join(texts, "doc_id")
    candidate_docs = candidate_docs.select(
        "doc_id", _words("text").alias("words"), "places"
    )
    start = greatest(col("first_word") - margin, lit(0)) + 1
    passage = F.slice("words", start, col("item_words") + 2 * margin).alias("passage")
    passages = candidate_docs.select("doc_id", "words", inline("places"))
    passages = passages.select("doc_id", "item_id", "first_word", passage)
    with bloom_filtered_joins(texts.sparkSession, candidates_by_doc.count()):
        passages = store(passages)
    joined = salted_left_join(passages, item_shingles, "item_id", "doc_id")
    joined = joined.withColumn("passage", concat_ws(" ", lit(""), "passage", lit("")))

    def add_if_present(acc: Column, entry: Column) -> Column:
        is_present = contains("passage", concat(lit(" "), entry["shingle"], lit(" ")))
        return acc + when(is_present, entry["weight"]).otherwise(0)

    matched_weight = aggregate("weighted", lit(0).cast("long"), add_if_present)
    similarity = (matched_weight / col("item_weight")).alias("similarity")
    return joined.select("doc_id", "item_id", "first_word", similarity)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    ``similarity`` is the weighted fraction of the item's shingles in the best-matching passage,
    and ``first_word`` is that passage's start position. Ties go to the earliest passage. The
    similarity threshold is inclusive.

    Null and empty texts, and items shorter than one shingle, match nothing. Long texts are not
    truncated. Rows with a null id are dropped, and duplicate ids keep the lexicographically
    greatest text. If either input is empty, so is the result.
    """
    spark = docs.sparkSession
    texts = deduplicate_texts_by_id(docs)
    with scratch_tables(spark, "leak-search") as store:
        items = store(_prepare_benchmark_items(benchmark, config))
        n_items, min_item_words = items.agg(count("*"), F.min(F.size("words"))).first()
        if not n_items:
            return empty_dataframe(spark, _LEAKS_SCHEMA)
        step = min(MAX_STEP, min_item_words // 2)
        candidates = store(
            _find_candidates(texts, store(_item_windows(items, step)), step, config)
        )
        item_shingles = store(_idf_weighted_shingles(items, n_items, config))
        sort_key = struct("similarity", -col("first_word"))
        scored = _score_candidates(candidates, texts, item_shingles, config, store)
        best_matches = scored.groupBy("doc_id", "item_id").agg(
            max_by("first_word", sort_key).alias("first_word"),
            F.max("similarity").alias("similarity"),
        )
        return materialize(
            best_matches.filter(col("similarity") >= config.min_similarity), "leaks"
        )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Summarise ``find_leaks`` per document: ``contaminated``, ``item_ids`` and max ``similarity``.

    A clean document has an empty ``item_ids`` and a null ``similarity``.
    """
    leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    doc_ids = select_texts_with_id(docs).select("doc_id").distinct()
    return doc_ids.join(leaks, "doc_id", "left").select(
        "doc_id",
        col("similarity").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the documents that contain no benchmark item, preserving all columns."""
    return exclude_docs(docs, find_leaks(docs, benchmark, config))
