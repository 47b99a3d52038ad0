"""Quality filtering based on simple text statistics and similarity to trusted text.

Two multinomials over hashed n-grams are fitted, one on trusted texts and one on the raw corpus. A document's mean
log-likelihood ratio per n-gram is near zero for ordinary prose and strongly negative for patterns found only in the
raw corpus: symbol runs, all-caps text, keyword lists. Filtering uses a fixed threshold, with no resampling.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.llm.tasks import Columns, annotate, map_chunks
from minutebook.llm.text import RaggedArray, Words, to_code_points, mix, concat_ranges

BUCKET_BITS = 17
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
REPEAT_WINDOW = 3
_STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def fit_log_ratios(
    raw_df: DataFrame, trusted_df: DataFrame, *, pseudo_count: float = 5.0
) -> np.ndarray:
    """Compute log(trusted probability / raw probability) per n-gram bucket, using all texts in both DataFrames.

    Raw counts are scaled to the trusted total, then both are smoothed with `pseudo_count`. An n-gram too rare to be
    expected in the trusted text therefore has negligible weight. With no trusted text, every log ratio is 0.
    """
    raw_counts = count_ngrams(raw_df)
    trusted_counts = count_ngrams(trusted_df)
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((trusted_counts + pseudo_count) / (expected_counts + pseudo_count))


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_log_ratio: float = -0.2,
) -> DataFrame:
    """Add text statistics, the mean `log_ratio`, and the `base_failed` and `kept` flags.

    Words are split on ASCII whitespace. The statistics are `n_words`, `word_chars` (code points in words),
    `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words covered by
    a repeated word trigram). A text fails the base rules if it has too few words or too many repeated words;
    otherwise it is kept if its log ratio is at least `min_log_ratio`. A null or empty text gets all zeros and fails.
    Duplicate rows get identical results. Input columns are preserved unless an output column has the same name.
    Empty input returns no rows.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    stats_df = annotate(
        docs,
        lambda texts: _compute_text_stats(texts, broadcast_ratios.value),
        _STATS_SCHEMA,
    )
    return stats_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= min_log_ratio),
        }
    )


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count n-grams per bucket. Each task pre-aggregates, so it shuffles at most one row per bucket."""

    def count_partition(chunks: Iterator[tuple[list]]) -> Iterator[Columns]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for (texts,) in chunks:
            for buckets in hash_ngrams(texts, Words.verbatim(texts).hashes()):
                counts += np.bincount(buckets.values, minlength=len(counts))
        yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts_df = map_chunks(
        docs.select("text"), count_partition, "bucket long, n long"
    )
    bucket_counts = (
        partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(1 << BUCKET_BITS, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def hash_ngrams(texts: Sequence[str], words: RaggedArray) -> list[RaggedArray]:
    """Hash each text's words, word bigrams and character trigrams into buckets."""
    return [
        ngrams.buckets(BUCKET_BITS)
        for ngrams in (words, words.ngrams(2), to_code_points(texts).ngrams(3))
    ]


def _compute_text_stats(texts: Sequence[str], log_ratios: np.ndarray) -> Columns:
    encoded = [text.encode() for text in texts]
    words = Words(encoded).hashes()
    feature_groups = hash_ngrams(texts, words)
    log_ratio_sum = sum(
        buckets.sums(log_ratios[buckets.values]) for buckets in feature_groups
    )
    return {
        "n_words": words.sizes,
        "word_chars": [
            len(text) - _count_bytes(data, WHITE_SPACE)
            for text, data in zip(texts, encoded)
        ],
        "n_symbols": [_count_bytes(data, SYMBOLS) for data in encoded],
        "n_dup_lines": [_count_repeated_lines(data) for data in encoded],
        "n_repeat_words": _count_repeated_words(words),
        "log_ratio": log_ratio_sum
        / np.maximum(sum(buckets.sizes for buckets in feature_groups), 1),
    }


def _count_bytes(data: bytes, target_bytes: bytes) -> int:
    return len(data) - len(data.translate(None, target_bytes))


def _count_repeated_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    windows = words.ngrams(REPEAT_WINDOW)
    salted_hashes = windows.values + np.repeat(
        mix(np.arange(len(words), dtype=np.uint64)), windows.sizes
    )
    order = np.argsort(salted_hashes)
    duplicate_indices = np.flatnonzero(np.diff(salted_hashes[order]) == 0)
    window_starts = concat_ranges(words.bounds[:-1], windows.sizes)[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    repeat_mask = np.zeros(len(words.values), np.int64)
    repeat_mask[window_starts[:, None] + np.arange(REPEAT_WINDOW)] = 1
    return words.sums(repeat_mask)
