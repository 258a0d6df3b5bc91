"""Score documents for toxicity with a convolutional network and calibrate per-language thresholds.

The model is trained on a bounded sample of labelled texts. Scoring and calibration run over all
rows. Thresholds are calibrated on the scores of all labelled texts outside the training sample. A
sixth of the labelled texts is always held out, so that calibration data remains even when every
text would fit within the sample limits.
"""

from __future__ import annotations

import dataclasses
import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from shelfcast.execution import disable_broadcast, empty_dataframe
from shelfcast.llm import arrays, convnet
from shelfcast.llm.convnet import ConvNet, TrainingConfig
from shelfcast.llm.documents import (
    select_texts_with_id,
    limit_arrow_batch_size,
    exclude_docs,
)
from shelfcast.llm.skew import salted_left_join
from shelfcast.sources.staging import scratch_tables, materialize

DEFAULT_THRESHOLD = 0.7

_CALIBRATION_SHARE = 6
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the training sample: number of distinct texts and total bytes."""

    rows: int = 8_000
    bytes: int = 20 << 20


def _text_hash() -> Column:
    return xxhash64(coalesce("text", lit(""))).alias("text_hash")


def _is_calibration_row() -> Column:
    return pmod("text_hash", lit(_CALIBRATION_SHARE)) == 0


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per document, which is toxic if any of its labels is toxic."""
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )


def _sample_class(candidates: DataFrame, label: int, bound: SampleLimits) -> pa.Table:
    """Sample the texts of one class in ascending hash order, up to the row and byte limits."""
    eligible = candidates.filter((col("toxic") == label) & (col("size") <= bound.bytes))
    sample = eligible.orderBy("text_hash").limit(bound.rows).toArrow()
    return sample.filter(
        np.cumsum(sample["size"].to_numpy(), dtype=np.int64) <= bound.bytes
    )


def _train_on_executor(sample: DataFrame, config: TrainingConfig) -> ConvNet:
    """Hash the bounded sample in parallel, train on one executor and collect only the weights."""
    width = convnet.BUCKETS_PER_WORD

    @arrow_udf("binary")
    def hash_words(texts: pa.Array) -> pa.Array:
        words = map(convnet.hashed_words, arrays.iter_text_slices(texts))
        return pa.concat_arrays(
            [arrays.pack_binary(hashes, width * offsets) for hashes, offsets in words]
        )

    def train(table: pa.Table) -> pa.Table:
        order = np.argsort(table["text_hash"].to_numpy())
        buffers = (table["words"][i].as_buffer() for i in order)
        words = [
            np.frombuffer(buffer, np.uint32).reshape(-1, width) for buffer in buffers
        ]
        model = convnet.train(words, table["toxic"].to_numpy()[order], config)
        return pa.table({"weights": [pickle.dumps(dataclasses.asdict(model))]})

    train_df = sample.select(
        "text_hash", "toxic", hash_words(make_valid_utf8("text")).alias("words")
    )
    with limit_arrow_batch_size(train_df):
        (model_row,) = (
            train_df.groupBy().applyInArrow(train, "weights binary").collect()
        )
    return ConvNet(**pickle.loads(model_row.weights))


def _sample_and_fit(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits, config: TrainingConfig
) -> tuple[ConvNet, DataFrame]:
    """Return the trained model and the ``text_hash`` of each text in its training sample."""
    spark = docs.sparkSession
    texts = select_texts_with_id(docs).select("doc_id", "text", _text_hash())
    sizes = texts.select("doc_id", "text_hash", octet_length("text").alias("size"))
    candidates = (
        disable_broadcast(sizes)
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("text_hash", "size")
    )
    candidates = candidates.agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    with scratch_tables(spark, "toxicity-sample") as stage:
        candidates = stage(candidates.filter(~_is_calibration_row()))
        n_total, n_toxic = candidates.agg(
            count("*"), count_if(col("toxic") == 1)
        ).first()
        class_samples = [_sample_class(candidates, label, bound) for label in (0, 1)]
    if not all(map(len, class_samples)):
        return convnet.constant_network((n_toxic + 1) / (n_total + 2)), empty_dataframe(
            spark, "text_hash long"
        )
    sample_keys = broadcast(spark.createDataFrame(pa.concat_tables(class_samples)))
    sample = texts.join(sample_keys, ["doc_id", "text_hash"]).dropDuplicates(
        ["text_hash"]
    )
    model = _train_on_executor(sample, config)
    oversampling_ratio = (len(class_samples[1]) / n_toxic) / (
        len(class_samples[0]) / (n_total - n_toxic)
    )
    model = dataclasses.replace(model, bias=model.bias - math.log(oversampling_ratio))
    return model, sample_keys.select("text_hash")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    config: TrainingConfig = TrainingConfig(),
) -> ConvNet:
    """Train a model on the texts in ``docs`` that have a label in ``labels`` (``toxic`` 0 or 1).

    Texts are deduplicated before training. If either class has no examples, the model scores every
    text as the smoothed fraction of toxic labels, which is 0.5 when there are no labels.
    """
    return _sample_and_fit(docs, labels, bound, config)[0]


def score_toxicity(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Score each row on its text only. Return ``doc_id``, ``lang``, ``text_hash`` and ``score``."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        dataclasses.asdict(model)
    )

    @arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(ConvNet(**broadcast_weights.value).scores(texts))

    score = predict(make_valid_utf8("text")).alias("score")
    return docs.select("doc_id", "lang", _text_hash(), score)


def calibrate_language_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the ``threshold`` per ``lang``, in steps of 0.01, with the fewest misclassifications.

    Ties go to the threshold closest to the default. A language needs at least ``min_examples`` of
    each class in ``scores``, which must exclude the texts used for training.
    """
    labelled = scores.join(_deduplicate_labels(labels), "doc_id")
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram = labelled.groupBy("lang", score_bin.alias("step")).agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean")
    )
    cutoff = explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    errors = when(col("step") >= col("cut"), col("clean")).otherwise(col("toxic"))
    candidates = (
        histogram.withColumn("cut", cutoff)
        .groupBy("lang", "cut")
        .agg(
            F.sum(errors).alias("mistakes"),
            least(F.sum("toxic"), F.sum("clean")).alias("examples"),
        )
    )
    candidates = candidates.withColumn("threshold", col("cut") / _THRESHOLD_STEPS)
    distance = F.abs(col("threshold") - DEFAULT_THRESHOLD)
    rank = row_number().over(
        Window.partitionBy("lang").orderBy("mistakes", distance, "cut")
    )
    ranked = candidates.filter(col("examples") >= min_examples).withColumn("rank", rank)
    return ranked.filter("rank = 1").select("lang", "threshold")


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train the model, score every row and apply calibrated per-language thresholds.

    Returns ``doc_id``, ``score``, ``threshold`` and ``rejected`` for each row.

    ``lang`` selects the threshold and does not affect the score. A null or rare language uses the
    default threshold, and a score equal to the threshold is rejected. Null text is scored as an
    empty string, and long text is not truncated. Null labels are ignored. Duplicate rows and rows
    with a null ``doc_id`` are each classified, and empty input returns no rows.
    """
    model, train_hashes = _sample_and_fit(docs, labels, bound, config)
    with limit_arrow_batch_size(docs):
        scores = materialize(score_toxicity(docs, model), "toxicity")
    holdout = scores.join(train_hashes, "text_hash", "left_anti")
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return salted_left_join(
        scores, calibrate_language_thresholds(holdout, labels), "lang", "doc_id"
    ).select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that score below their language's threshold, keeping all columns."""
    return exclude_docs(docs, classify_toxicity(docs, labels).filter("rejected"))
