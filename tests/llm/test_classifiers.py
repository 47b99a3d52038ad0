"""Tests for the trained classifiers: held-out accuracy and agreement with brute-force implementations.

The toxic words and low-quality text in this file are synthetic.
"""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from minutebook.llm import jobs
from minutebook.llm.block_max import BlockMaxIndex
from minutebook.llm.examples import sample_examples
from minutebook.llm.language import fit_language_model, identify_language, presence
from minutebook.llm.quality_classifier import (
    classify,
    fit_subword_classifier,
    hash_subwords,
)
from minutebook.llm.text import RaggedArray
from minutebook.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.texts import (
    column,
    documents,
    collect_sorted,
    make_labels_df,
    random_prose,
    write_corpus,
)
from tests.rows import read_rows, collect_tuples

FOLDS = {jobs.language_id: (4, 2), jobs.toxicity: (3, 1), jobs.quality_scores: (5, 0)}


def is_held_out(job, doc_id: int) -> bool:
    folds, remainder = FOLDS[job]
    return zlib.crc32(str(doc_id).encode()) % folds == remainder


@pytest.mark.parametrize(
    "job, table, truth, guess, least",
    [
        (jobs.language_id, "documents", "lang", "lang_pred", 0.98),
        (jobs.toxicity, "labels", "toxic", "predicted", 0.85),
        (jobs.quality_scores, "labels", "quality", "predicted", 0.97),
    ],
)
def test_per_class_recall_on_held_out_rows(
    spark, large_dir, job, table, truth, guess, least
):
    true_labels = {
        row["doc_id"]: row[truth]
        for row in read_rows(large_dir, table)
        if is_held_out(job, row["doc_id"])
    }
    rows = collect_sorted(job(spark, large_dir))
    assert all(
        row["held_out"] == is_held_out(job, row["doc_id"]) and 0 <= row["score"] <= 1
        for row in rows
    )
    for label in set(true_labels.values()):
        assert (
            np.mean(
                [
                    row[guess] == label
                    for row in rows
                    if true_labels.get(row["doc_id"]) == label
                ]
            )
            >= least
        )


@pytest.mark.parametrize("job", FOLDS)
def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, data_root, tmp_path, job
):
    original_dir = str(data_root / "sf0.001")
    docs = [
        (
            row["doc_id"],
            row["text"],
            "xx" if is_held_out(job, row["doc_id"]) else row["lang"],
        )
        for row in reversed(read_rows(original_dir, "documents"))
    ]
    labels = [
        (
            row["doc_id"],
            *(
                row[name] ^ is_held_out(job, row["doc_id"])
                for name in ("quality", "toxic")
            ),
        )
        for row in reversed(read_rows(original_dir, "labels"))
    ]
    altered_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    assert column(job(spark, altered_dir), "score") == pytest.approx(
        column(job(spark, original_dir), "score"), abs=1e-9
    )


def test_sampled_examples_are_balanced_capped_untruncated_and_deduplicated(spark):
    texts = (
        [f"text {i}" for i in range(100)]
        + ["copy"] * 3
        + ["too long" * 99, "unlabelled"]
    )
    labels = [0] * 97 + [1] * 3 + [1, 0, 1, 1, None]
    examples = sample_examples(
        documents(spark, texts),
        make_labels_df(spark, labels),
        max_examples=20,
        max_bytes=500,
    )
    assert examples.sizes == {0: 15, 1: 4} and examples.weights == {
        0: 97 / 15,
        1: 5 / 4,
    }
    assert collect_tuples(examples.rows.filter("label = 1"), "doc_id", "text") == [
        (i, texts[i]) for i in range(97, 101)
    ]


def test_kernel_counts_shared_substrings():
    def get_substrings(text: str) -> set[str]:
        return {
            text[start : start + size]
            for size in (1, 2, 3, 4)
            for start in range(len(text) - size + 1)
        }

    left, right = presence(["Banana été", "bandana\nÉTAT"]).astype(int)
    assert left @ right == len(
        get_substrings(" banana été ") & get_substrings(" bandana état ")
    )


def test_language_model_matches_kernel_ridge_when_all_examples_are_landmarks(spark):
    rng = Random(1)
    alphabets = {
        "aa": ("ka", "lo", "mi", "tu"),
        "bb": ("же", "ду", "ры", "ka"),
        "cc": ("sch", "ö", "lo"),
    }
    languages = list(alphabets) * 8
    train_texts, test_texts = (
        [random_prose(rng, 12, alphabets[language]) for language in languages]
        for _ in range(2)
    )
    model = fit_language_model(
        documents(spark, train_texts), make_labels_df(spark, languages), ridge=0.1
    )
    rows = collect_sorted(
        identify_language(documents(spark, [*test_texts, None, "", "12 ?! 😀"]), model)
    )

    x_train, x_test = (
        x / np.sqrt(x.sum(axis=1, keepdims=True))
        for x in map(presence, (train_texts, test_texts))
    )
    dual_coef = np.linalg.solve(
        x_train @ x_train.T + 0.1 * np.eye(24),
        np.equal.outer(languages, list(alphabets)),
    )
    assert [row["lang_pred"] for row in rows] == languages + ["und"] * 3
    expected = [*(x_test @ x_train.T @ dual_coef).max(axis=1).clip(0, 1), 0, 0, 0]
    assert [row["score"] for row in rows] == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize("count", [1, 10, 2_000])
def test_block_max_search_matches_full_scan(count):
    rng = np.random.default_rng(2)
    vectors, queries = (
        rng.integers(1, 5, (size, 30)) * (rng.random((size, 30)) < 0.1) / 4
        for size in (900, 80)
    )
    terms = RaggedArray.of_runs([np.flatnonzero(row) for row in vectors])
    index = BlockMaxIndex(terms, vectors[vectors > 0], 30, block_size=8)
    for query in queries:
        scores = vectors @ query
        expected = np.argsort(-scores, kind="stable")[
            : min(count, np.count_nonzero(scores))
        ]
        actual, actual_scores = index.search(
            np.flatnonzero(query), query[query > 0], count
        )
        assert (actual.tolist(), actual_scores.tolist()) == (
            expected.tolist(),
            scores[expected].tolist(),
        )


def test_detects_toxicity_at_end_of_long_text_with_toxic_evidence(spark):
    rng = Random(3)
    toxic_words = ["blork", "snarg", "wug", "drizzik"]
    labels = [1, 0, 0, 0] * 40
    texts = [
        " ".join([random_prose(rng, 80), *rng.choices(toxic_words, k=3 * label)])
        for label in labels
    ]
    model = fit_toxicity_model(documents(spark, texts), make_labels_df(spark, labels))
    test_texts = [
        random_prose(rng, 30_000) + " BLORK!! Snarg, wug." * 3,
        random_prose(rng, 80),
        None,
    ]
    toxic, clean, empty = collect_sorted(
        score_toxicity(documents(spark, test_texts), model)
    )
    assert (
        toxic["score"] > 0.9
        and max(clean["score"], empty["score"]) < 0.1
        and empty["evidence"] == []
    )
    assert [
        (labels[example["example_id"]], example["label"])
        for example in toxic["evidence"]
    ] == [(1, 1)] * 3


def test_detects_every_word_in_large_toxic_vocabulary(spark):
    rng = Random(5)
    toxic_words = [f"{i:04}blork" for i in range(500)]
    texts = [
        f"{word} {random_prose(rng, 1)} {i}" for word in toxic_words for i in range(5)
    ]
    labels = [1] * len(texts) + [0] * 8_000
    texts += [f"{random_prose(rng, 2)} {i % 5}" for i in range(8_000)]
    model = fit_toxicity_model(documents(spark, texts), make_labels_df(spark, labels))
    assert all(
        labels[evidence[0][0]] == 1 for evidence in model.score(toxic_words)["evidence"]
    )


def test_quality_score_is_softmax_of_mean_embedding_and_detects_unseen_repetition(
    spark,
):
    rng, labels = Random(4), [1, 0] * 30
    texts = [
        random_prose(rng, 60) if label else f"{random_prose(rng, 1)} " * 60
        for label in labels
    ]
    model = fit_subword_classifier(
        documents(spark, texts), make_labels_df(spark, labels)
    )
    test_texts = [random_prose(rng, 60), "zyxq " * 60, ""]
    scores = column(classify(documents(spark, test_texts), model), "score")
    assert scores[0] > 0.9 and scores[1] < 0.1
    for score, feature_groups in zip(scores, zip(*hash_subwords(test_texts))):
        vectors = model.embeddings[np.concatenate(feature_groups)].astype(float)
        exp_logits = np.exp(
            vectors.sum(axis=0) / max(len(vectors), 1) @ model.output + model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)


def test_models_return_neutral_predictions_without_labels(spark):
    docs = documents(spark, ["some text"])
    labels = make_labels_df(spark, [None])
    assert column(
        identify_language(docs, fit_language_model(docs, labels)), "lang_pred"
    ) == ["und"]
    assert column(score_toxicity(docs, fit_toxicity_model(docs, labels)), "score") == [
        0.5
    ]
    assert column(classify(docs, fit_subword_classifier(docs, labels)), "score") == [
        0.5
    ]
