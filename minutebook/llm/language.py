"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct character n-grams of length 1 to 4 that
two texts share, normalised so that self-similarity is 1. The Nyström method restricts the solution to a few
landmark texts, so training only needs aggregates sized by the landmark count, which tasks compute in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.llm.examples import sample_examples
from minutebook.llm.tasks import Columns, annotate, flat_map_chunks, map_chunks
from minutebook.llm.text import to_code_points
from minutebook.session import scratch_tables

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)
BUCKET_BITS = 16
BATCH_ROWS = 32
TRAINING_TASKS = 12
LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A classifier whose `weights` are the landmark presence matrix times the ridge coefficients.

    There is one column per language. Precomputing the product is equivalent to evaluating the kernel per landmark.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> Columns:
        scores = np.concatenate(
            [
                (features @ self.weights) / norms
                for features, norms in _iter_presence_batches(texts)
            ]
        )
        best_indices = scores.argmax(axis=1)
        return {
            "lang_pred": [self.languages[index] for index in best_indices],
            "score": scores.max(axis=1).clip(0, 1),
        }


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    landmarks: int = 256,
    ridge: float = 0.01,
    max_examples: int = 12_000,
    max_bytes: int = 64 << 20,
) -> LanguageModel:
    """Fit a one-vs-rest regression per language on the documents listed in `labels` (`doc_id`, `label`).

    Training uses at most `max_examples` texts and `max_bytes` in total, and excludes texts with no letters. With no
    training examples, the model predicts `und`. Allow a few dozen `landmarks` per language.
    """
    with scratch_tables(docs.sparkSession):
        examples = sample_examples(
            docs.filter(F.col("text").rlike(LETTER)), labels, max_examples, max_bytes
        )
        languages = tuple(examples.sizes)
        if not languages:
            return LanguageModel(
                (UNDETERMINED,), np.zeros((1 << BUCKET_BITS, 1), np.float32)
            )
        packed_landmarks = _choose_landmarks(examples.rows, landmarks)
        kernel_products = _compute_kernel_products(
            examples.rows, packed_landmarks, languages
        )

    active_buckets, basis = _build_landmark_basis(packed_landmarks)
    gram, targets = np.hsplit(kernel_products, [len(packed_landmarks)])
    coefficients = np.linalg.lstsq(
        gram + ridge * (basis.T @ basis), targets, rcond=1e-10
    )[0]
    weights = np.zeros((1 << BUCKET_BITS, len(languages)), np.float32)
    # Quantising to a fixed-point grid makes the sums exact, so scores do not depend on BLAS summation order.
    weights[active_buckets] = (
        np.round(basis @ coefficients.astype(np.float32) * 2**14) / 2**14
    )
    return LanguageModel(languages, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the highest-scoring language, and its `score` clipped to [0, 1].

    Text that is null, empty or has no letters gets `und` and 0. Ties are broken by language name. Duplicate rows
    get identical results, other columns pass through unless they share a name with an output column, and empty
    input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    has_letter = F.col("text").rlike(LETTER)
    return annotate(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    ).withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(has_letter, F.col("score")).otherwise(0.0),
        }
    )


def presence(texts: Sequence[str]) -> np.ndarray:
    """Return a boolean matrix of hashed n-gram presence per text. The kernel is the dot product of two rows."""
    code_points = to_code_points([text.lower() for text in texts])
    features = np.zeros((len(texts), 1 << BUCKET_BITS), bool)
    for size in NGRAM_SIZES:
        for row, buckets in zip(
            features, code_points.ngrams(size).buckets(BUCKET_BITS)
        ):
            row[buckets] = True
    return features


def _iter_presence_batches(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(texts), BATCH_ROWS):
        features = presence(texts[start : start + BATCH_ROWS])
        yield features.astype(np.float32), _row_norms(features)


def _row_norms(features: np.ndarray) -> np.ndarray:
    return np.sqrt([[max(np.count_nonzero(row), 1)] for row in features])


def _choose_landmarks(examples: DataFrame, count: int) -> list[bytes]:
    """Return the bit-packed presence vectors of `count` examples, selected round-robin across languages."""
    rank_in_language = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    selected = (
        examples.select("draw", rank_in_language.alias("turn"))
        .orderBy("turn", "draw")
        .limit(count)
    )

    def pack_features(texts: list[str]) -> Columns:
        return {"bits": [np.packbits(presence([text])).tobytes() for text in texts]}

    texts = examples.join(F.broadcast(selected), "draw").select("text")
    return sorted(
        bytes(row.bits)
        for row in flat_map_chunks(texts, pack_features, "bits binary").collect()
    )


def _build_landmark_basis(
    packed_landmarks: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram buckets present in any landmark, and one unit-norm column per landmark over those buckets."""
    features = np.unpackbits(
        np.frombuffer(b"".join(packed_landmarks), np.uint8)
    ).reshape(len(packed_landmarks), -1)
    active_buckets = np.flatnonzero(features.any(axis=0))
    return (
        active_buckets,
        (features[:, active_buckets] / _row_norms(features).astype(np.float32)).T,
    )


def _compute_kernel_products(
    examples: DataFrame, packed_landmarks: Sequence[bytes], languages: Sequence[str]
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the example-by-landmark kernel matrix and Y holds one-hot language labels."""
    broadcast_landmarks = examples.sparkSession.sparkContext.broadcast(packed_landmarks)
    shape = (len(packed_landmarks), len(packed_landmarks) + len(languages))

    def accumulate(chunks: Iterator[tuple[list, list]]) -> Iterator[Columns]:
        active_buckets, basis = _build_landmark_basis(broadcast_landmarks.value)
        total = np.zeros(shape)
        for texts, labels in chunks:
            batches = _iter_presence_batches(texts)
            kernel = np.concatenate(
                [
                    (features.take(active_buckets, axis=1) @ basis) / norms
                    for features, norms in batches
                ]
            )
            total += kernel.T @ np.hstack([kernel, np.equal.outer(labels, languages)])
        yield {"total": [total.tobytes()]}

    partial_sums = map_chunks(
        examples.select("text", "label").repartition(TRAINING_TASKS),
        accumulate,
        "total binary",
    )
    return sum(
        np.frombuffer(row.total).reshape(shape) for row in partial_sums.collect()
    )
