"""Tests for the quality rules. All low-quality text in this file is synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from minutebook.llm import jobs
from minutebook.llm.quality_rules import (
    BUCKET_BITS,
    apply_quality_rules,
    fit_log_ratios,
    hash_ngrams,
)
from minutebook.llm.text import Words
from tests.llm.texts import documents, random_words, collect_sorted, random_prose
from tests.rows import read_rows

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ZERO_WEIGHTS = np.zeros(1 << BUCKET_BITS)


def test_statistics_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "é😀\u00a0x #*$%&|<>!": (2, 13, 8, 0, 0),
        "a b\na b\na b\r\nA b\n\n\na b": (10, 10, 0, 2, 6 + 3),
        "x x x": (3, 3, 0, 0, 0),
        "x x x x": (4, 4, 0, 0, 4),
        "a b c d a b c": (7, 7, 0, 0, 6),
    }
    rows = collect_sorted(
        apply_quality_rules(documents(spark, cases).coalesce(1), ZERO_WEIGHTS)
    )
    assert [tuple(row[name] for name in STATISTICS) for row in rows] == list(
        cases.values()
    )


def test_base_rules_at_boundary_values(spark):
    words = random_words(Random(1), 75)
    texts = [
        " ".join(doc_words)
        for doc_words in (
            words[:49],
            words[:50],
            words + words[:25],
            words[:74] + words[:25],
        )
    ]
    rows = collect_sorted(apply_quality_rules(documents(spark, texts), ZERO_WEIGHTS))
    assert (
        [row["kept"] for row in rows]
        == [not row["base_failed"] for row in rows]
        == [False, True, True, False]
    )


def test_log_ratio_matches_smoothed_multinomial_models(spark):
    rng = Random(2)
    clean_texts = [random_prose(rng, 200) for _ in range(60)]
    texts = clean_texts + [
        random_prose(rng, 200).replace(" ", "### ") for _ in range(5)
    ]
    texts += [random_prose(rng, 200).upper() for _ in range(5)]
    docs_df = documents(spark, texts)
    rows = collect_sorted(
        apply_quality_rules(
            docs_df, fit_log_ratios(docs_df, documents(spark, clean_texts[:30]))
        )
    )

    ngram_features = hash_ngrams(texts, Words.verbatim(texts).hashes())
    counts = np.array(
        [
            np.bincount(np.concatenate(doc_features), minlength=1 << BUCKET_BITS)
            for doc_features in zip(*ngram_features)
        ]
    )
    trusted = counts[:30].sum(axis=0) + 5
    raw = counts.sum(axis=0) * counts[:30].sum() / counts.sum() + 5
    expected = (
        counts
        @ (np.log(trusted / trusted.sum()) - np.log(raw / raw.sum()))
        / counts.sum(axis=1)
    )
    assert [row["log_ratio"] for row in rows] == pytest.approx(expected)
    assert [row["kept"] for row in rows] == [True] * 60 + [False] * 10
    assert not fit_log_ratios(docs_df, docs_df.limit(0)).any()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_filter_decisions_match_quality_labels(spark, data_root, scale):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(str(data_root / scale), "labels")
    }
    rows = collect_sorted(
        jobs.quality_rules(spark, str(data_root / scale)).filter("not base_failed")
    )
    assert all(
        row["kept"] == labels[row["doc_id"]] for row in rows if row["doc_id"] in labels
    )
    assert np.mean([row["kept"] for row in rows if row["doc_id"] not in labels]) > 0.85
