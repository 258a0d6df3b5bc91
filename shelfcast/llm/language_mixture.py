"""Mixture model for language identification, applied to a batch of texts within one task.

A text is modelled as a sequence of short spans, each in a single language. Byte n-grams give each
span's likelihood under every language, and expectation-maximisation (EM) estimates the text's
language proportions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm import arrays

BUCKET_BITS = 17
NGRAM_ORDERS = (2, 4)
SPAN_BYTES = 32

_LETTER_TABLE = np.array(
    [n if n > 127 or chr(n).isalpha() else 0 for n in range(256)], np.uint8
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_BATCH_CELLS = 1 << 18


@dataclass(frozen=True)
class MixtureConfig:
    """EM settings. A text may have any number of languages, at ``penalty * log(bytes)`` nats each."""

    penalty: float = 4.0
    tolerance: float = 1e-3
    max_iterations: int = 50


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes (non-letters zeroed, padded to whole spans) and each text's span count."""
    lowered = pc.fill_null(pc.utf8_lower(texts), "").cast(pa.binary())
    lengths = pc.binary_length(lowered).to_numpy() + 1
    span_counts = (lengths + max(NGRAM_ORDERS)) // SPAN_BYTES + 1
    padding = pc.binary_repeat(b" ", span_counts * SPAN_BYTES - lengths)
    data, _ = arrays.unpack_binary(
        pc.binary_join_element_wise(b" ", lowered, padding, b"")
    )
    return _LETTER_TABLE[data], span_counts


def _iter_ngram_buckets(
    letters: np.ndarray, chunk_size: int
) -> Iterator[list[np.ndarray]]:
    """Yield the hash bucket at every byte for each n-gram order, in chunks of ``chunk_size`` bytes.

    N-grams without letters hash to bucket 0, which is ignored in scoring.
    """
    windows = np.ndarray(len(letters), "<u4", np.pad(letters, (0, 4)), strides=(1,))
    for start in range(0, len(letters), chunk_size):
        ngrams = windows[start : start + chunk_size]
        yield [
            (ngrams << 32 - 8 * order) * _HASH_MULTIPLIER >> 32 - BUCKET_BITS
            for order in NGRAM_ORDERS
        ]


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count the n-grams in the texts by order and hash bucket."""
    counts = np.zeros((len(NGRAM_ORDERS), 1 << BUCKET_BITS), np.int64)
    for text_slice in arrays.iter_text_slices(texts):
        for buckets_by_order in _iter_ngram_buckets(
            _normalize_letters(text_slice)[0], arrays.SLICE_BYTES
        ):
            for order_counts, buckets in zip(counts, buckets_by_order):
                order_counts += np.bincount(buckets, minlength=len(order_counts))
    counts[:, 0] = 0
    return counts


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Convert counts by order, bucket and language to smoothed log probabilities.

    Smoothing interpolates with the mean over languages, so an unseen n-gram favours no language.
    """
    frequencies = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(
        np.float32
    )
    log_probs = np.log(
        0.99 * frequencies
        + 0.01 * frequencies.mean(axis=2, keepdims=True)
        + np.float32(1e-8)
    )
    log_probs[:, 0] = 0
    return log_probs


def _span_log_likelihoods(letters: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return log likelihoods (languages by spans), scaled for overlap and relative to each span's max."""
    chunk_size = max(_MAX_BATCH_CELLS // table.shape[2] // SPAN_BYTES, 1) * SPAN_BYTES
    chunks = []
    for buckets_by_order in _iter_ngram_buckets(letters, chunk_size):
        span_buckets = (
            buckets.reshape(-1, SPAN_BYTES).T for buckets in buckets_by_order
        )
        chunks.append(
            sum(
                log_probs.take(indices, axis=0).sum(axis=0)
                for log_probs, indices in zip(table, span_buckets)
            )
        )
    log_likelihoods = np.concatenate(chunks).T.astype(np.float64, order="C") / sum(
        NGRAM_ORDERS
    )
    return log_likelihoods - log_likelihoods.max(axis=0)


def fit_proportions(
    likelihoods: np.ndarray,
    span_counts: np.ndarray,
    initial_weights: np.ndarray,
    config: MixtureConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return the proportions (languages by texts) and each text's log likelihood.

    Languages that are 0 in ``initial_weights`` remain excluded. Convergence is checked per text.
    """
    proportions = initial_weights / initial_weights.sum(axis=0)
    active = np.arange(len(span_counts))
    active_likelihoods = likelihoods
    for _ in range(config.max_iterations):
        active_counts = span_counts[active]
        joint = active_likelihoods * np.repeat(
            proportions[:, active], active_counts, axis=1
        )
        offsets = arrays.lengths_to_offsets(active_counts)[:-1]
        updated = (
            np.add.reduceat(joint / joint.sum(axis=0), offsets, axis=1) / active_counts
        )
        changed = (
            np.abs(updated - proportions[:, active]).max(axis=0) > config.tolerance
        )
        proportions[:, active] = updated
        if not changed.any():
            break
        active = active[changed]
        active_likelihoods = active_likelihoods.compress(
            np.repeat(changed, active_counts), axis=1
        )
    marginals = (likelihoods * np.repeat(proportions, span_counts, axis=1)).sum(axis=0)
    return proportions, np.add.reduceat(
        np.log(marginals), arrays.lengths_to_offsets(span_counts)[:-1]
    )


def _log_likelihood_upper_bound(
    likelihoods: np.ndarray, span_counts: np.ndarray, proportions: np.ndarray
) -> np.ndarray:
    """Return a per-text upper bound on the log likelihood of any mixture, tight at the optimum.

    By Jensen's inequality, the gain per span is at most the log of the largest mean gradient.
    """
    offsets = arrays.lengths_to_offsets(span_counts)[:-1]
    marginals = (likelihoods * np.repeat(proportions, span_counts, axis=1)).sum(axis=0)
    gradients = np.add.reduceat(likelihoods / marginals, offsets, axis=1) / span_counts
    return np.add.reduceat(np.log(marginals), offsets) + span_counts * np.log(
        gradients.max(axis=0)
    )


def infer_proportions(
    texts: pa.Array, table: np.ndarray, config: MixtureConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the proportions (texts by languages) of each text's best language set, and a confidence.

    Languages are ranked by an initial fit over all of them. The top k are refitted for increasing
    k, and the set with the highest penalised likelihood is selected. A text is pruned from the
    search only when no larger set can score higher. The confidence is the top language's proportion
    times its posterior against the languages outside the set.
    """
    letters, span_counts = _normalize_letters(texts)
    log_likelihoods = _span_log_likelihoods(letters, table)
    likelihoods = np.exp(log_likelihoods)
    full_fit, _ = fit_proportions(
        likelihoods,
        span_counts,
        np.ones((len(log_likelihoods), len(span_counts))),
        config,
    )
    ranks = np.argsort(np.argsort(-full_fit, axis=0, kind="stable"), axis=0)
    best_fit = np.zeros_like(full_fit)
    best_score = np.full(len(span_counts), -np.inf)
    upper_bound = _log_likelihood_upper_bound(likelihoods, span_counts, full_fit)
    penalty = config.penalty * np.log(span_counts * SPAN_BYTES)
    for k in range(1, len(log_likelihoods) + 1):
        can_improve = upper_bound - k * penalty > best_score
        if not can_improve.any():
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, span_counts), axis=1
        )
        initial_weights = (full_fit * (ranks < k)).compress(can_improve, axis=1)
        fitted, score = fit_proportions(
            active_likelihoods, span_counts[can_improve], initial_weights, config
        )
        score -= k * penalty[can_improve]
        best_fit[:, can_improve] = np.where(
            score > best_score[can_improve], fitted, best_fit[:, can_improve]
        )
        best_score[can_improve] = np.maximum(score, best_score[can_improve])
    monolingual_scores = np.add.reduceat(
        log_likelihoods, arrays.lengths_to_offsets(span_counts)[:-1], axis=1
    )
    top_score = np.take_along_axis(
        monolingual_scores, best_fit.argmax(axis=0, keepdims=True), axis=0
    )[0]
    excluded_score = np.logaddexp.reduce(
        np.where(best_fit > 0, -np.inf, monolingual_scores), axis=0
    )
    return best_fit.T, np.minimum(
        best_fit.max(axis=0)
        * np.exp(top_score - np.logaddexp(top_score, excluded_score)),
        1,
    )
