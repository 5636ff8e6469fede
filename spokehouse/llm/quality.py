"""A fastText-style quality classifier using averaged subword embeddings (Joulin et al., 2016).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. Each document is
represented by the mean of its embeddings, which a softmax layer maps to a probability. Both layers are
trained with stochastic gradient descent on a bounded sample. Scoring takes a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from spokehouse.llm.columns import text_or_empty, with_struct_fields
from spokehouse.llm.hashing import hash_windows, hash_words, mix64
from spokehouse.llm.workers import make_batched_text_udf
from spokehouse.plans.materialize import materialize


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes text features into ``2 ** bits`` buckets. Case and punctuation are preserved as quality signals."""

    bits: int = 18
    gram_sizes: tuple[int, ...] = (2, 3, 4)

    def features(
        self, texts: Sequence[str | None]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (text indices, feature ids) for each feature type, with one entry per occurrence."""
        for text_idx, hashes in self._hashes(texts):
            yield text_idx, (hashes >> (64 - self.bits)).view(np.int64)

    def _hashes(
        self, texts: Sequence[str | None]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        tokenized = [(text or "").encode().split() for text in texts]
        word_hashes = hash_words([word for words in tokenized for word in words])
        text_idx = np.repeat(np.arange(len(texts)), [len(words) for words in tokenized])
        yield text_idx, word_hashes
        # Hash bigrams by the difference of their word hashes, so that all doubled words map to the same feature.
        in_same_text = text_idx[1:] == text_idx[:-1]
        yield text_idx[1:][in_same_text], mix64(np.diff(word_hashes)[in_same_text])

        padded_texts = [
            f" {b' '.join(words).decode()} " if words else "" for words in tokenized
        ]
        code_points = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        text_idx = np.repeat(
            np.arange(len(texts)), [len(text) for text in padded_texts]
        )
        is_non_space = code_points != ord(" ")
        for size in self.gram_sizes:
            ngrams = hash_windows(code_points, size)
            in_same_word = text_idx[: len(ngrams)] == text_idx[size - 1 :]
            for offset in range(1, size - 1):
                in_same_word &= is_non_space[offset : offset + len(ngrams)]
            yield text_idx[: len(ngrams)][in_same_word], ngrams[in_same_word]

    def shares(self, texts: Sequence[str | None]) -> list[dict[str, np.ndarray]]:
        """Return each text's distinct feature ids (``rows``) and their relative frequencies (``shares``)."""
        occurrences = np.concatenate(
            [
                text_idx << self.bits | feature_ids
                for text_idx, feature_ids in self.features(texts)
            ]
        )
        keys, counts = np.unique(occurrences, return_counts=True)
        boundaries = np.searchsorted(keys, np.arange(1, len(texts)) << self.bits)
        feature_ids = (keys & (1 << self.bits) - 1).astype(np.int32)
        per_text = zip(np.split(feature_ids, boundaries), np.split(counts, boundaries))
        return [
            {"rows": ids, "shares": (count / max(count.sum(), 1)).astype(np.float32)}
            for ids, count in per_text
        ]


class _Example(NamedTuple):
    rows: np.ndarray
    shares: np.ndarray
    label: int


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample is capped at ``max_rows`` rows and ``max_bytes`` of untruncated text."""

    max_rows: int = 4000
    max_bytes: int = 16 << 20
    dimensions: int = 8
    epochs: int = 6
    learning_rate: float = 0.1
    # Learning rate multiplier for the embeddings, to compensate for the tiny gradients caused by mean pooling.
    embedding_boost: float = 500
    seed: int = 1


@dataclass(frozen=True, eq=False)
class QualityModel:
    subwords: SubwordHasher
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the predicted probability of label 1. A text with no words is scored from the bias alone."""
        # A two-class softmax depends only on the logit difference, so precompute one margin per feature.
        margins = spark.sparkContext.broadcast(
            self.embeddings @ np.diff(self.output, axis=0)[0].astype(np.float64)
        )
        hasher = self.subwords
        bias = float(self.bias[1] - self.bias[0])

        def score_batch(texts: list[str | None]) -> np.ndarray:
            sums = np.zeros(len(texts))
            counts = np.zeros(len(texts))
            for text_idx, feature_ids in hasher.features(texts):
                sums += np.bincount(text_idx, margins.value[feature_ids], len(texts))
                counts += np.diff(np.searchsorted(text_idx, np.arange(len(texts) + 1)))
            return (1 + np.tanh((sums / np.maximum(counts, 1) + bias) / 2)) / 2

        return make_batched_text_udf(spark, score_batch, "double")(text)


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether ``doc_id`` hashes to the test fold, one of ``num_folds``. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    hasher: SubwordHasher = SubwordHasher(),
) -> QualityModel:
    """Train a model on the texts in ``docs`` that have a ``quality`` of 0 or 1 in ``labels``.

    Ids are used only to join labels and select the sample, so the same input always produces the same model.
    Null and conflicting labels are ignored, and duplicate rows count once. With no training examples, the model
    scores every text 0.5.
    """
    encode_udf = make_batched_text_udf(
        docs.sparkSession, hasher.shares, "rows array<int>, shares array<float>"
    )
    sample = _sample_training_data(docs, labels, config).repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    encoded = with_struct_fields(sample, encode_udf("text")).drop("text").toArrow()
    examples = [
        _Example(
            feature_ids.values.to_numpy(), frequencies.values.to_numpy(), label.as_py()
        )
        for feature_ids, frequencies, label in zip(
            encoded["rows"], encoded["shares"], encoded["quality"]
        )
    ]
    return _fit_sgd(
        [examples[index] for index in np.argsort(encoded["lot"].to_numpy())],
        config,
        hasher,
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled texts by hash order (``lot``) up to the size limits, without collecting them in one task."""
    mean_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    consistent_labels = mean_labels.where(col("quality").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = consistent_labels.orderBy(
        xxhash64("doc_id", lit(config.seed)), "doc_id"
    ).limit(config.max_rows)
    sample = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = sample.select(
        xxhash64("doc_id", "text").alias("lot"), col("quality").cast("int"), "text"
    )
    sample = materialize(
        sample.where(octet_length("text") <= config.max_bytes).distinct()
    )
    sizes = (
        sample.select("lot", octet_length("text").alias("bytes"))
        .orderBy("lot")
        .limit(config.max_rows)
    )
    within_limit = sizes.withColumn(
        "fits", F.sum("bytes").over(Window.orderBy("lot")) <= config.max_bytes
    ).where("fits")
    return sample.join(broadcast(within_limit), "lot", "semi")


def _fit_sgd(
    examples: list[_Example], config: TrainingConfig, hasher: SubwordHasher
) -> QualityModel:
    """Minimise cross-entropy loss with per-example SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << hasher.bits, config.dimensions), np.float32)
    output_weights = rng.normal(
        0, config.dimensions**-0.5, (2, config.dimensions)
    ).astype(np.float32)
    bias = np.zeros(2, np.float32)
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(config.epochs)]
    )
    for step, index in enumerate(order):
        feature_ids, frequencies, label = examples[index]
        vectors = embeddings.take(feature_ids, axis=0)
        hidden = frequencies @ vectors
        logits = output_weights @ hidden + bias
        gradient = np.exp(logits - np.logaddexp(*logits))
        gradient[label] -= 1
        gradient *= config.learning_rate * (1 - step / len(order))
        embeddings[feature_ids] = vectors - np.outer(
            frequencies, config.embedding_boost * gradient @ output_weights
        )
        output_weights -= np.outer(gradient, hidden)
        bias -= gradient
    return QualityModel(hasher, embeddings, output_weights, bias)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` for the full ``text`` and a ``predicted`` label: 1 if ``score >= threshold``, otherwise 0.

    Null text is treated as empty, and empty texts are still scored. Identical texts get identical scores.
    """
    scored = with_struct_fields(
        docs, struct(model.score(docs.sparkSession, col("text")).alias("score"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Keep the rows for which ``score_quality`` predicts 1, with all columns unchanged."""
    return docs.where(model.score(docs.sparkSession, col("text")) >= threshold)
