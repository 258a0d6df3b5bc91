"""Identify the languages of each document and their proportions.

N-gram counts are aggregated over all labelled texts. The model has a fixed number of hash buckets
per language, so its size does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from shelfcast.llm import arrays, language_mixture
from shelfcast.llm.language_mixture import BUCKET_BITS, NGRAM_ORDERS, MixtureConfig
from shelfcast.sources.staging import scratch_tables

UNDETERMINED = "und"

# Each language adds 1 MB to the model, which is broadcast to every executor.
MAX_LANGUAGES = 256

_PREDICTIONS_SCHEMA = (
    "doc_id long, lang_pred string, score double, "
    "languages array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities indexed by n-gram order, bucket and language."""

    languages: tuple[str, ...]
    table: np.ndarray


def _valid_utf8_text() -> Column:
    return make_valid_utf8("text").alias("text")


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = language_mixture.count_ngrams(texts).ravel()
            nonzero_cells = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero_cells)),
                    "cell": nonzero_cells,
                    "n": counts[nonzero_cells],
                }
            )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang``, omitting languages with no letters in ``text``."""
    labelled = docs.filter(col("lang").isNotNull()).select("lang", _valid_utf8_text())
    counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, cell long, n long"
    )
    with scratch_tables(docs.sparkSession, "language-counts") as store:
        counts = store(counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")))
        language_rows = (
            counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        counts = counts.toArrow()
    languages = tuple(sorted(row.lang for row in language_rows))
    table = np.zeros((len(NGRAM_ORDERS), 1 << BUCKET_BITS, len(languages)), np.float32)
    if not languages:
        return LanguageModel(languages, table)
    lang_indices = pc.index_in(counts["lang"], pa.array(languages)).to_numpy()
    table.reshape(-1, len(languages))[counts["cell"].to_numpy(), lang_indices] = counts[
        "n"
    ].to_numpy()
    return LanguageModel(languages, language_mixture.log_probabilities(table))


def _predict_languages(
    texts: pa.Array, model: LanguageModel, config: MixtureConfig
) -> dict:
    labels = pa.array([*model.languages, UNDETERMINED])
    shares = np.zeros((len(texts), 1))
    scores = np.zeros(len(texts))
    if model.languages:
        shares, scores = language_mixture.infer_proportions(texts, model.table, config)
    has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(
        False
    )
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1) * has_letter[:, None]
    is_present = shares > 0
    entries = pa.StructArray.from_arrays(
        [labels.take(order[is_present]), shares[is_present]], ["lang", "share"]
    )
    offsets = arrays.lengths_to_offsets(is_present.sum(axis=1)).astype(np.int32)
    return {
        "lang_pred": labels.take(
            np.where(is_present[:, 0], order[:, 0], len(model.languages))
        ),
        "score": scores * has_letter,
        "languages": pa.ListArray.from_arrays(offsets, entries),
    }


def identify_languages(
    docs: DataFrame, model: LanguageModel, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return ``doc_id``, the top language ``lang_pred``, its ``score``, and ``languages`` by share.

    Predictions use only the text, which is never truncated. If the text is null or has no letters,
    or the model has no languages, the prediction is ``und`` with score 0. Ties are broken by
    language name. Duplicate rows and rows with a null ``doc_id`` each get a prediction, and empty
    input returns no rows.
    """
    languages = model.languages
    broadcast_table = docs.sparkSession.sparkContext.broadcast(model.table)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(languages, broadcast_table.value)
        for batch in batches:
            offset = 0
            for texts in arrays.iter_text_slices(batch["text"]):
                ids = {"doc_id": batch["doc_id"][offset : offset + len(texts)]}
                yield pa.record_batch(
                    ids | _predict_languages(texts, local_model, config)
                )
                offset += len(texts)

    return docs.select(col("doc_id").cast("long"), _valid_utf8_text()).mapInArrow(
        predict_batches, _PREDICTIONS_SCHEMA
    )
