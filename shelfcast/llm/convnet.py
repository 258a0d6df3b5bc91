"""A small convolutional text classifier in NumPy (Kim, 2014).

A word vector is the sum of the hashed embeddings of the word and its prefixes, which covers
out-of-vocabulary forms. Filters of several widths are convolved over the words and max-pooled over
the whole text, and a logistic output layer turns the pooled activations into a score.

Max pooling cannot distinguish one indicative word from five, so each word vector is circularly
shifted by the word's hash. Different words then activate different filters, and their
contributions add up.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm import arrays

_STEM_BYTES = (4, 6)
BUCKETS_PER_WORD = 1 + len(_STEM_BYTES)

_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])
_WORD_BATCH_SIZE = 1 << 14

# A bucket gets initial log odds only if its class 1 to class 0 frequency ratio exceeds this.
_MIN_ENRICHMENT = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    dimensions: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 16
    min_texts: int = 2
    evidence_steps: int = 400
    evidence_penalty: float = 1.0
    evidence_dropout: float = 0.5
    epochs: int = 2
    min_steps: int = 150
    batch: int = 32
    learning_rate: float = 0.002
    embedding_rate: float = 0.3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.filters % self.dimensions:
            raise ValueError(
                "the filters of a width must be a multiple of the dimensions"
            )


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hash buckets for each lower-cased word and its stems, and per-text offsets."""
    data, offsets = arrays.unpack_padded(pc.utf8_lower(texts))
    starts, lengths = arrays.word_spans(_IS_WORD_BYTE[data])
    word_hashes = arrays.hash_spans(data, starts, lengths)
    stem_hashes = (
        (arrays.hash_spans(data, starts, np.minimum(lengths, size)) >> 32) + size
        for size in _STEM_BYTES
    )
    return np.column_stack([word_hashes, *stem_hashes]).astype(
        np.uint32
    ), np.searchsorted(starts, offsets)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))


def _roll_vectors(vectors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Circularly shift each vector by the corresponding entry of ``shifts``."""
    size = vectors.shape[-1]
    tiled = np.tile(vectors.reshape(-1, size), 2)
    rotations = sliding_window_view(tiled, size, axis=1)
    return rotations[np.arange(len(tiled)), -shifts.ravel() % size].reshape(
        vectors.shape
    )


@dataclass
class ConvNet:
    """Network weights. Only ``buckets`` seen in training have an embedding.

    Embedding row 0 is reserved for padding and unknown buckets.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    kernels: list[np.ndarray]
    filter_bias: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @cached_property
    def _bucket_index(self) -> pd.Index:
        return pd.Index(self.buckets)

    def rows_of(self, words: np.ndarray) -> np.ndarray:
        """Return the embedding row indices of each hashed word, followed by its circular shift."""
        rows = self._bucket_index.get_indexer(words.ravel()).reshape(words.shape) + 1
        return np.column_stack([rows, words[:, 0] % self.embeddings.shape[1]]).astype(
            np.int32
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        scores = [np.empty(0)]
        for batch in arrays.iter_text_slices(texts):
            words, offsets = hashed_words(batch)
            pooled, _ = self._pool(*self._spaced(self.rows_of(words), np.diff(offsets)))
            hidden = np.maximum(pooled + self.filter_bias, 0)
            scores.append(_sigmoid(hidden @ self.output + self.bias))
        return np.concatenate(scores)

    def _spaced(
        self, rows: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Zero-pad the texts so that no filter spans two, and return the rows and text offsets."""
        padding = max(map(len, self.kernels))
        offsets = arrays.lengths_to_offsets(word_counts + 2 * padding)
        padded = np.zeros((offsets[-1] + padding, rows.shape[1]), np.int32)
        padded[
            np.repeat(offsets[:-1] + padding, word_counts)
            + arrays.segment_positions(word_counts)
        ] = rows
        return padded, offsets

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        bucket_embeddings = (
            self.embeddings.take(rows[..., i], 0) for i in range(BUCKETS_PER_WORD)
        )
        return _roll_vectors(sum(bucket_embeddings), rows[..., -1])

    def _pool(
        self, rows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convolve and max-pool in batches, returning the max and argmax per text and filter."""
        pooled = np.full((len(offsets) - 1, len(self.output)), -np.inf, np.float32)
        positions = np.zeros(pooled.shape, np.int64)
        filter_indices = np.arange(len(self.output))
        for start in range(0, offsets[-1], _WORD_BATCH_SIZE):
            size = min(_WORD_BATCH_SIZE, offsets[-1] - start)
            vectors = self._embed(
                rows[start : start + size + max(map(len, self.kernels))]
            )
            activations = np.vstack(
                [
                    sum(tap.T @ vectors[i : i + size].T for i, tap in enumerate(kernel))
                    for kernel in self.kernels
                ]
            )
            bounds = np.clip(offsets - start, 0, size)
            for text_idx in np.flatnonzero(np.diff(bounds)):
                argmax = bounds[text_idx] + activations[
                    :, bounds[text_idx] : bounds[text_idx + 1]
                ].argmax(axis=1)
                values = activations[filter_indices, argmax]
                positions[text_idx] = np.where(
                    values > pooled[text_idx], start + argmax, positions[text_idx]
                )
                pooled[text_idx] = np.maximum(values, pooled[text_idx])
        return pooled, positions

    def dense_weights(self) -> list[np.ndarray]:
        return [*self.kernels, self.filter_bias, self.output, self.bias]

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list, list]:
        """Return the dense and sparse gradients of the mean log loss.

        Dense gradients follow the order of ``dense_weights``. Sparse gradients are
        (rows, gradient) pairs for the embeddings.
        """
        rows, offsets = self._spaced(
            np.concatenate(texts), np.array(list(map(len, texts)))
        )
        pooled, positions = self._pool(rows, offsets)
        hidden = np.maximum(pooled + self.filter_bias, 0)
        error = (_sigmoid(hidden @ self.output + self.bias) - labels) / len(labels)
        pooled_grad = np.outer(error, self.output) * (hidden > 0)
        dense, sparse = [], []
        by_width = (
            np.hsplit(values, len(self.kernels)) for values in (positions, pooled_grad)
        )
        for kernel, window_starts, grad in zip(self.kernels, *by_width):
            window_rows = rows[window_starts[:, :, None] + np.arange(len(kernel))]
            dense.append(np.einsum("tf,tfwd->wdf", grad, self._embed(window_rows)))
            word_grad = _roll_vectors(
                np.einsum("tf,wdf->tfwd", grad, kernel), -window_rows[..., -1]
            )
            sparse.append((window_rows[..., :-1], word_grad[..., None, :]))
        return [
            *dense,
            pooled_grad.sum(axis=0),
            error @ hidden,
            error.sum(keepdims=True),
        ], sparse


def _find_frequent_buckets(texts: Sequence[np.ndarray], min_texts: int) -> np.ndarray:
    """Return the embedding vocabulary: the buckets that occur in at least ``min_texts`` texts."""
    buffer = bytearray()
    for words in texts:
        buffer += pd.unique(words.ravel()).tobytes()
    buckets = np.frombuffer(buffer, np.uint32)
    buckets.sort()
    starts = arrays.run_starts(buckets)
    return buckets[starts[np.diff(starts, append=len(buckets)) >= min_texts]]


def _find_enriched_buckets(
    texts: Sequence[np.ndarray], labels: np.ndarray, buckets: np.ndarray
) -> list[np.ndarray]:
    """Return, per text, the indices of ``buckets`` enriched in class 1, once per distinct word."""
    bucket_index = pd.Index(buckets)

    def lookup_indices(words: np.ndarray) -> np.ndarray:
        indices = bucket_index.get_indexer(
            words[np.unique(words[:, 0], return_index=True)[1]].ravel()
        )
        return indices[indices >= 0]

    counts = np.zeros((2, len(buckets)), np.int64)
    for words, label in zip(texts, labels):
        np.add.at(counts[label], lookup_indices(words), 1)
    totals = counts.sum(axis=1) + 1
    is_enriched = counts[1] / totals[1] > _MIN_ENRICHMENT * (counts[0] + 1) / totals[0]
    return [indices[is_enriched[indices]] for indices in map(lookup_indices, texts)]


def _fit_bucket_log_odds(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    buckets: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return each bucket's contribution to the log odds of class 1, and the intercept.

    Fits a non-negative logistic regression by projected gradient descent with momentum. The
    penalty suppresses words that are merely rare, and weakens as a weight grows. Each step applies
    dropout to the class 1 texts; otherwise co-occurring words would each be too weak on their own.
    """
    rng = np.random.default_rng(config.seed)
    enriched = _find_enriched_buckets(texts, labels, buckets)
    text_indices = np.repeat(np.arange(len(texts)), list(map(len, enriched)))
    bucket_indices, feature_indices, counts = np.unique(
        np.concatenate(enriched), return_inverse=True, return_counts=True
    )
    weights, velocity = np.zeros((2, len(bucket_indices)))
    bias = np.log(labels.mean() / (1 - labels.mean()))
    for step in range(config.evidence_steps):
        keep_mask = (
            rng.random(len(text_indices))
            >= config.evidence_dropout * labels[text_indices]
        )
        scores = _sigmoid(
            bias
            + np.bincount(
                text_indices, weights[feature_indices] * keep_mask, len(texts)
            )
        )
        errors = labels - scores
        penalty = config.evidence_penalty / (1 + weights / 2)
        grad = np.bincount(feature_indices, errors[text_indices] * keep_mask) - penalty
        lr = (
            0.1
            * _learning_rate_factor(step, config.evidence_steps)
            / np.sqrt(counts + 10)
        )
        velocity = np.maximum(np.clip(0.9 * velocity + lr * grad, -0.3, 0.3), -weights)
        weights += velocity
        bias += errors.sum() / (2 * (scores * (1 - scores) + 0.02).sum())
    return np.bincount(bucket_indices, weights, len(buckets)), bias


def _learning_rate_factor(step: int, n_steps: int) -> float:
    """Return the learning rate multiplier: 1 for half of the steps, then a linear decay to 0."""
    return min(1, 2 - 2 * step / n_steps)


def _init_network(
    texts: Sequence[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> ConvNet:
    """Warm-start one embedding dimension from ``_fit_bucket_log_odds``, with a filter per shift.

    Max pooling backpropagates only to the words with the highest activation, so with random
    initialisation a few informative words among hundreds are learned late or never.
    """
    buckets = _find_frequent_buckets(texts, config.min_texts)
    log_odds, bias = _fit_bucket_log_odds(texts, labels, buckets, config)
    rng = np.random.default_rng(config.seed)

    def sample_noise(*shape: int) -> np.ndarray:
        return 0.002 * rng.standard_normal(shape, np.float32)

    embeddings = sample_noise(len(buckets) + 1, config.dimensions)
    embeddings[0], embeddings[1:, 0] = 0, log_odds
    kernels = [
        sample_noise(width, config.dimensions, config.filters)
        for width in config.widths
    ]
    filter_indices = np.arange(config.filters)
    for kernel in kernels:
        kernel[
            len(kernel) // 2, filter_indices % config.dimensions, filter_indices
        ] += 1
    hidden_size = len(kernels) * config.filters
    output = config.dimensions / hidden_size + sample_noise(hidden_size)
    return ConvNet(
        buckets,
        embeddings,
        kernels,
        sample_noise(hidden_size),
        output,
        np.float32([bias]),
    )


def constant_network(probability: float) -> ConvNet:
    """Return a network that predicts ``probability`` for every text."""
    zeros = np.zeros((1, 1, 1), np.float32)
    logit = np.log([probability / (1 - probability)])
    return ConvNet(
        np.empty(0, np.uint32), zeros[0], [zeros], zeros[0, 0], zeros[0, 0], logit
    )


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, config: TrainingConfig
) -> ConvNet:
    """Train a network on texts encoded by ``hashed_words``. Both classes must be present.

    Uses Adam for the dense weights and plain SGD for the embeddings.
    """
    network = _init_network(texts, labels, config)
    rng = np.random.default_rng(config.seed)
    moments = [np.zeros((2, *weights.shape)) for weights in network.dense_weights()]
    n_steps = max(config.min_steps, config.epochs * len(texts) // config.batch)
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(texts), size=config.batch)
        dense, sparse = network.gradients(
            [network.rows_of(texts[i]) for i in batch], labels[batch]
        )
        lr = config.learning_rate * _learning_rate_factor(step, n_steps)
        lr *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for weights, grad, (first_moment, second_moment) in zip(
            network.dense_weights(), dense, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weights -= lr * first_moment / (np.sqrt(second_moment) + 1e-6)
        for rows, grad in sparse:
            np.subtract.at(
                network.embeddings, rows, (config.embedding_rate * grad).astype("f4")
            )
        network.embeddings[0] = 0
    return network
