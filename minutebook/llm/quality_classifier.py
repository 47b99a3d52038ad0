"""A text classifier based on learned subword embeddings.

Words, word bigrams and character n-grams are hashed into a single embedding table. A text's embeddings are
mean-pooled and passed to a softmax layer. Both layers are trained by stochastic gradient descent on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from minutebook.llm.examples import sample_examples
from minutebook.llm.tasks import annotate, chunk_bounds
from minutebook.llm.text import RaggedArray, Words, to_code_points
from minutebook.session import scratch_tables

BUCKET_BITS = 18
CHARACTER_NGRAM_SIZES = (2, 3, 4)
# All bigrams of two identical words share this bucket, so repetition is detected even for unseen words.
REPEAT_BUCKET = 1 << BUCKET_BITS


@dataclass(frozen=True)
class SubwordClassifier:
    """Model parameters: one embedding per hash bucket and a softmax layer for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_subword_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    dimensions: int = 8,
    epochs: int = 6,
    learning_rate: float = 0.5,
    max_examples: int = 4_000,
    max_bytes: int = 12 << 20,
    seed: int = 0,
) -> SubwordClassifier:
    """Train a classifier on the documents listed in `labels` (`doc_id`, `label`: 0 or 1).

    Training uses at most `max_examples` untruncated texts, up to `max_bytes` in total, with class-balanced sampling.
    It is deterministic for the same texts and labels. With no training examples, every score is 0.5.
    """
    with scratch_tables(docs.sparkSession):
        examples = sample_examples(
            docs, labels.filter("label in (0, 1)"), max_examples, max_bytes
        )
        sample = examples.rows.toArrow().sort_by("draw")
    texts = sample["text"].to_pylist()
    bags = [
        bag
        for start, end in chunk_bounds([len(text) for text in texts])
        for bag in _build_feature_bags(texts[start:end])
    ]
    return _train_sgd(
        bags,
        sample["label"].to_numpy(),
        dimensions,
        epochs,
        learning_rate,
        np.random.default_rng(seed),
    )


def classify(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add `score`, the softmax probability of label 1.

    A null or empty text maps to the zero vector, so its score depends only on the bias. Duplicate rows get identical
    scores. Other columns are preserved, but an existing `score` is overwritten. Empty input returns no rows.
    """
    # Mean pooling and the output layer are both linear, so each embedding reduces to a logit margin for label 1.
    bucket_margins = (
        model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    ).astype(np.float64)
    broadcast_margins = docs.sparkSession.sparkContext.broadcast(bucket_margins)
    bias = float(model.bias[1] - model.bias[0])

    def score_texts(texts: list[str]) -> dict:
        feature_groups = hash_subwords(texts)
        margin_sum = sum(
            buckets.sums(broadcast_margins.value[buckets.values])
            for buckets in feature_groups
        )
        margin = (
            margin_sum / np.maximum(sum(buckets.sizes for buckets in feature_groups), 1)
            + bias
        )
        return {"score": 0.5 + 0.5 * np.tanh(margin / 2)}

    return annotate(docs, score_texts, "score double")


def hash_subwords(texts: Sequence[str]) -> list[RaggedArray]:
    """Hash each text's words, word bigrams and character n-grams into buckets."""
    words = Words.verbatim(texts).hashes()
    code_points = to_code_points(texts)
    bigrams = words.ngrams(2).buckets(BUCKET_BITS)
    bigrams.values[(np.diff(words.values) == 0)[np.diff(words.rows) == 0]] = (
        REPEAT_BUCKET
    )
    char_ngrams = (
        code_points.ngrams(size).buckets(BUCKET_BITS) for size in CHARACTER_NGRAM_SIZES
    )
    return [words.buckets(BUCKET_BITS), bigrams, *char_ngrams]


def _build_feature_bags(texts: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct buckets and their relative frequencies, used as pooling weights."""
    bucket_counts = (
        np.unique(np.concatenate(feature_groups), return_counts=True)
        for feature_groups in zip(*hash_subwords(texts))
    )
    return [
        (buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32))
        for buckets, counts in bucket_counts
    ]


def _train_sgd(
    bags: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    dimensions: int,
    epochs: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> SubwordClassifier:
    embeddings = np.zeros((REPEAT_BUCKET + 1, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    if not bags:
        return SubwordClassifier(embeddings, output, bias)

    sample_weights = 1 / np.bincount(labels)[labels]
    sample_indices = rng.choice(
        len(bags),
        max(epochs * len(bags), 10_000),
        p=sample_weights / sample_weights.sum(),
    )
    # Each embedding has a tiny weight in the mean, so scale up its learning rate to compensate.
    embedding_lr_scale = 1 / max(
        float(np.median([weights @ weights for _, weights in bags])), 1e-4
    )
    for index, lr in zip(
        sample_indices, np.linspace(learning_rate, 0, len(sample_indices)).tolist()
    ):
        buckets, weights = bags[index]
        vectors = embeddings.take(buckets, axis=0)
        mean = weights @ vectors
        logits = mean @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[index]] -= 1
        if abs(error[0]) > 1e-4:
            embeddings[buckets] = vectors - np.outer(
                weights, lr * embedding_lr_scale * (output @ error)
            )
            output -= lr * np.outer(mean, error) / (1 + mean @ mean) / 10
            bias -= lr * error / 10
    return SubwordClassifier(embeddings, output, bias)
