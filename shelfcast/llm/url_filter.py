"""Classify URLs with rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from shelfcast.llm.skew import with_group_totals
from shelfcast.sources.staging import scratch_tables, materialize

FEATURES = (
    "length",
    "host_length",
    "host_depth",
    "host_hyphens",
    "path_depth",
    "digit_ratio",
    "entropy",
    "parameters",
    "query_length",
    "top_level_share",
    "domain_share",
    "extension_share",
)

# Keywords that weakly label a host as gambling, adult, drug, scam or tracking if no labels exist.
SEED_WORDS = tuple(
    "bets betting casino poker adult porn xxx pills viagra phishing scam spam ads tracker".split()
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any subdomain whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest rule matching ``host`` and ``path``, preferring block rules on ties."""
    if any(rule.verdict not in ("allow", "block") or not rule.host for rule in rules):
        raise ValueError("a rule needs a host and the verdict allow or block")
    matched_rule = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        host = rule.host.translate(str.maketrans(_UPPER, _UPPER.lower()))
        host_matches = concat(lit("."), "host").endswith(f".{host}")
        fields = lit(host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        matched_rule = matched_rule.when(
            host_matches & col("path").startswith(rule.path), struct(*fields)
        )
    return matched_rule


def _count_matches(text: Column | str, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _entropy(col_name: str) -> Column:
    """Compute the character-level Shannon entropy of a string column, in bits."""

    def add_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(col_name, char)) / length(col_name)
        return acc - probability * log2(probability)

    entropy = aggregate(array_distinct(split(col_name, "")), lit(0.0), add_term)
    return when(length(col_name) > 0, entropy).otherwise(0.0)


def url_features(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and the ``FEATURES`` columns for each row.

    The last three features are suffix frequencies over all rows: the fractions of URLs with the
    same top-level domain, the same last two domain labels, and the same file extension.
    """
    urls = pages.select("page_id", coalesce("url", lit("")).alias("url"))
    host = translate(regexp_extract("url", _HOST_AND_PATH, 1), _UPPER, _UPPER.lower())
    urls = urls.withColumns(
        {"host": host, "path": regexp_extract("url", _HOST_AND_PATH, 2)}
    )
    suffixes = {
        "top_level_share": substring_index("host", ".", -1),
        "domain_share": substring_index("host", ".", -2),
        "extension_share": regexp_extract("path", r"\.([^./]*)\z", 1),
    }
    total_rows = max(pages.count(), 1)
    for name, suffix in suffixes.items():
        with_counts = with_group_totals(
            urls.withColumn("suffix", suffix), ["suffix"], "page_id", n=(F.sum, lit(1))
        )
        urls = with_counts.withColumn(name, col("n") / total_rows).drop("suffix", "n")
    query = regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    lexical_features = {
        "length": length("url"),
        "host_length": length("host"),
        "host_depth": _count_matches("host", r"[^.]+"),
        "host_hyphens": _count_matches("host", "-"),
        "path_depth": _count_matches("path", "[^/]+"),
        "digit_ratio": _count_matches("url", "[0-9]") / greatest(length("url"), lit(1)),
        "entropy": _entropy("url"),
        "parameters": _count_matches(query, "[^&]+"),
        "query_length": length(query),
    }
    return urls.withColumns(lexical_features).select(
        "page_id", "url", "host", "path", *FEATURES
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def fit_url_classifier(
    examples: DataFrame, num_trees: int = 12, max_depth: int = 4
) -> GBTClassificationModel | None:
    """Train a GBT classifier on all ``examples`` to predict boolean ``blocked`` from ``FEATURES``.

    Duplicate examples are collapsed into one weighted row. Returns None if a class is missing.
    """
    label = col("blocked").cast("double").alias("label")
    weighted = (
        examples.filter(col("blocked").isNotNull()).groupBy(*FEATURES, label).count()
    )
    with scratch_tables(examples.sparkSession, "url-examples") as stage:
        weighted = stage(weighted)
        num_rows, num_classes = weighted.agg(
            count("*"), count_distinct("label")
        ).first()
        if num_classes < 2:
            return None
        # Each level of each tree runs as a separate job, so the overhead of tiny partitions would
        # dominate training time.
        train_df = _assemble_features(weighted.coalesce(num_rows // 100_000 + 1))
        classifier = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=0
        )
        return classifier.setWeightCol("count").fit(train_df)


def with_block_score(
    features: DataFrame, model: GBTClassificationModel | None
) -> DataFrame:
    """Add ``block_score``, the predicted probability that a URL is blocked (null if no model)."""
    if model is None:
        return features.withColumn("block_score", lit(None).cast("double"))
    score = vector_to_array("probability")[1].alias("block_score")
    return model.transform(_assemble_features(features)).select(
        *features.columns, score
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    labels: DataFrame | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The longest matching rule determines the verdict. If no rule matches, the URL is blocked when
    its score is at least ``block_threshold``. The model is trained on the URLs matched by a rule
    and on ``labels`` (``page_id``, ``blocked``). If ``labels`` is None, unmatched URLs are weakly
    labelled by whether their host contains one of the ``seed_words``; the words are not features,
    so the model learns the structure of such URLs. If the training data lacks a class, the score
    is null and unmatched URLs are allowed.

    A null URL or one without ``://`` has an empty host and path, and long URLs are not truncated.
    Duplicate rows and rows with a null ``page_id`` are each classified. Empty input returns no rows.
    """
    features = materialize(
        url_features(pages).withColumn("fit", _longest_matching_rule(rules)),
        "url-features",
    )
    if labels is None:
        seeds = lit(list(seed_words)).cast("array<string>")
        examples = features.withColumn(
            "blocked", arrays_overlap(split("host", "[^a-z]+"), seeds)
        )
    else:
        examples = features.join(labels.select("page_id", "blocked"), "page_id", "left")
    blocked_by_rule = col("fit.verdict") == "block"
    examples = examples.withColumn("blocked", coalesce(blocked_by_rule, "blocked"))
    model_verdict = when(col("block_score") >= block_threshold, "block").otherwise(
        "allow"
    )
    return with_block_score(features, fit_url_classifier(examples)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", model_verdict).alias("verdict"),
        "block_score",
    )
