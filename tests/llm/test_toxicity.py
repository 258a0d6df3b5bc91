"""Tests for the toxicity model's gradients, held-out accuracy and threshold calibration.

The toxic words are synthetic.
"""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from shelfcast.llm import convnet, toxicity
from shelfcast.llm.toxicity import (
    SampleLimits,
    fit_toxicity_model,
    classify_toxicity,
    calibrate_language_thresholds,
)
from tests.llm.support import replace_words, generate_text, table
from tests.support import rows_of

TOXIC_WORDS = ("grobnak", "Zurfle", "blätherk")


def text_of(n):
    return replace_words(
        generate_text(n, 40), {n % 40: TOXIC_WORDS[n % 3]} if n % 4 == 0 else {}
    )


def documents(spark, rows):
    return table(spark, rows, doc_id="int64", text="string", lang="string")


def labels(spark, rows):
    return table(spark, rows, doc_id="int64", toxic="int32")


def test_gradients_match_finite_differences():
    texts = pa.array(map(text_of, range(16)))
    y_true = np.arange(16) % 2
    words, offsets = convnet.hashed_words(texts)
    words = np.split(words, offsets[1:-1])
    network = convnet.train(words, y_true, convnet.TrainingConfig(min_steps=3))
    network.embeddings = np.random.default_rng(0).normal(
        0, 0.1, network.embeddings.shape
    )
    dense_grads, sparse_grads = network.gradients(
        [network.rows_of(doc_words) for doc_words in words], y_true
    )
    embedding_grad = np.zeros_like(network.embeddings)
    for rows, grad in sparse_grads:
        np.add.at(embedding_grad, rows, grad)
    # Skip row 0: it pads between texts, where max pooling has ties, and stays zero in training.
    embedding_grad[0] = 0

    def loss():
        return -np.log(np.abs(1 - y_true - network.scores(texts))).mean()

    all_weights = [*network.dense_weights(), network.embeddings]
    for weights, grad in zip(all_weights, [*dense_grads, embedding_grad]):
        max_index = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        base_loss = loss()
        weights[max_index] += 1e-4
        assert (loss() - base_loss) / 1e-4 == pytest.approx(grad[max_index], rel=0.05)
        weights[max_index] -= 1e-4


def test_rejects_only_toxic_texts_including_unseen_ones(spark):
    long_text = generate_text(1, 60_000)
    edge_cases = [
        (900, None),
        (901, ""),
        (902, long_text),
        (903, f"{long_text} GROBNAK!"),
        (901, ""),
        (None, "ka"),
    ]
    rows = [(n, text_of(n), "en" if n % 2 else None) for n in range(600)]
    label_rows = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (0, 1),
        (401, None),
        (None, 1),
        (-1, 1),
    ]
    docs = documents(spark, rows + [(*row, "en") for row in edge_cases])
    predictions = classify_toxicity(docs, labels(spark, label_rows)).collect()
    assert len(predictions) == 606 and all(0 <= row.score <= 1 for row in predictions)
    assert {row.doc_id for row in predictions if row.rejected} == {
        *range(0, 600, 4),
        903,
    }


def test_borderline_words_are_toxic_only_in_combination_even_when_far_apart():
    borderline_words = [f"{n}murk" for n in range(12)]
    rng = np.random.default_rng(0)
    y_true = (np.arange(1200) % 8 == 0).astype(int)

    def make_text(n):
        words = rng.choice(
            borderline_words, 5 if y_true[n] else int(n % 8 < 3), replace=False
        )
        return replace_words(generate_text(n, 60), dict(zip(range(3, 60, 12), words)))

    texts = pa.array(map(make_text, range(1200)))
    words, offsets = convnet.hashed_words(texts[:800])
    network = convnet.train(
        np.split(words, offsets[1:-1]), y_true[:800], convnet.TrainingConfig()
    )
    rejected = network.scores(texts[800:]) >= 0.7
    assert not rejected[y_true[800:] == 0].any()
    assert rejected[y_true[800:] == 1].mean() >= 0.9


@pytest.mark.parametrize("bound", [SampleLimits(rows=10), SampleLimits(bytes=32)])
def test_training_respects_per_class_sample_limits(spark, bound):
    texts = [str(100 + n) for n in range(200)]
    docs = documents(spark, [(n, text, "en") for n, text in enumerate(texts)])
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    network = fit_toxicity_model(
        docs, labels_df, bound, convnet.TrainingConfig(min_texts=1, min_steps=1)
    )
    train_ids = np.flatnonzero(
        network.rows_of(convnet.hashed_words(pa.array(texts))[0])[:, 0]
    )
    assert sorted(train_ids % 4 == 0) == [False] * 10 + [True] * 10


def test_per_language_thresholds_separate_classes(spark):
    cases = [("de", 0.1, 0.405), ("en", 0.3, 0.9), ("fr", 0.855, 1.0)] * 2 + [
        ("rare", 0.1, 0.2)
    ]
    rows = [
        (2 * n + y, case[0], 0, case[1 + y])
        for n, case in enumerate(cases)
        for y in (0, 1)
    ]
    scores_df = spark.createDataFrame(
        rows, "doc_id long, lang string, text_hash long, score double"
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(len(rows))])
    thresholds_df = calibrate_language_thresholds(scores_df, labels_df, min_examples=2)
    assert rows_of(thresholds_df) == [("de", 0.4), ("en", 0.7), ("fr", 0.86)]


@pytest.mark.parametrize("taken, threshold", [(10, 0.4), (11, 0.7)])
def test_calibration_uses_all_texts_outside_training_sample(
    spark, monkeypatch, taken, threshold
):
    texts = [str(100 + n) for n in range(60)]
    score_toxicity = toxicity.score_toxicity

    def fake_score_toxicity(docs, network):
        train_ids = np.flatnonzero(
            network.rows_of(convnet.hashed_words(pa.array(texts))[0])[:, 0]
        )
        toxic_score = when(col("doc_id").isin(train_ids.tolist()), 0.205).otherwise(
            0.405
        )
        score = when(col("doc_id") % 2 == 1, toxic_score).otherwise(0.1)
        return score_toxicity(docs, network).withColumn("score", score)

    # Each class has 30 texts and calibration needs 20. Leaking any toxic training example into
    # calibration would lower the threshold to 0.2.
    monkeypatch.setattr(toxicity, "score_toxicity", fake_score_toxicity)
    docs = documents(spark, [(n, text, "de") for n, text in enumerate(texts)])
    labels_df = labels(spark, [(n, n % 2) for n in range(60)])
    config = convnet.TrainingConfig(min_texts=1, min_steps=1)
    predictions_df = classify_toxicity(
        docs, labels_df, SampleLimits(rows=taken), config
    )
    assert {row.threshold for row in predictions_df.collect()} == {threshold}


def test_labelled_texts_without_usable_words_get_valid_scores(spark):
    rows = (
        "(1L, NULL), (2L, '?'), (3L, '!'), (4L, '..'), (5L, string(X'FF')), (6L, ' ')"
    )
    docs = spark.sql(
        f"SELECT *, 'en' AS lang FROM VALUES {rows} AS docs (doc_id, text)"
    )
    predictions_df = classify_toxicity(
        docs, labels(spark, [(n, n % 2) for n in range(1, 7)])
    )
    assert [0 < row.score < 1 for row in predictions_df.collect()] == [True] * 6


def test_rejects_nothing_without_labels(spark):
    empty_labels_df = labels(spark, [])
    predictions_df = classify_toxicity(
        documents(spark, [(1, "grobnak", "en")]), empty_labels_df
    )
    assert rows_of(predictions_df) == [(1, 0.5, 0.7, False)]
    assert rows_of(classify_toxicity(documents(spark, []), empty_labels_df)) == []
