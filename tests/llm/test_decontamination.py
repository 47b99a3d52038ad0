from __future__ import annotations

from random import Random

import numpy as np
import pytest

from minutebook.llm.cgk import embed
from minutebook.llm.decontamination import (
    BenchmarkIndex,
    LeakRule,
    find_closest_passage,
    mark_benchmark_leaks,
)
from minutebook.llm.text import odd_multipliers
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    column,
    corpus_frame,
    documents,
    apply_random_edits,
    random_words,
    collect_sorted,
    random_prose,
)


def reference_edit_distances(pattern: list, words: list, free_start: bool) -> list[int]:
    """Return the last row of the standard Levenshtein dynamic programming table."""
    row = [0 if free_start else end for end in range(len(words) + 1)]
    for index, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [index]
        for end, word in enumerate(words, 1):
            row.append(
                min(
                    prev_row[end] + 1,
                    row[-1] + 1,
                    prev_row[end - 1] + (word != pattern_word),
                )
            )
    return row


def test_closest_passage_matches_reference_edit_distance():
    rng = Random(1)
    for _ in range(400):
        pattern, words = (
            rng.choices(range(4), k=rng.randint(1, size))
            for size in (rng.choice([8, 90]), 100)
        )
        max_edits = len(pattern) * 2 // 5
        min_distance = min(reference_edit_distances(pattern, words, free_start=True))
        passage = find_closest_passage(pattern, words, max_edits)
        assert (passage is None) == (min_distance > max_edits)
        if passage:
            edits, start, end = passage
            assert (
                edits
                == min_distance
                == reference_edit_distances(
                    pattern, words[start:end], free_start=False
                )[-1]
            )


def test_insertion_changes_few_embedding_positions():
    words = odd_multipliers(201, seed=77)
    pair = np.concatenate([words[1:], words[:-1]])
    embeddings = (
        embed(pair, np.array([0, 200]), 200, odd_multipliers(350, seed))
        for seed in range(41)
    )
    assert (
        np.median(
            [
                np.count_nonzero(embedding[:, 0] != embedding[:, 1])
                for embedding in embeddings
            ]
        )
        < 20
    )


@pytest.mark.parametrize("size", [8, 14, 33, 59, 150])
def test_meets_target_recall_at_max_edit_distance(size):
    rng, rule = Random(size), LeakRule()
    items = [random_prose(rng, size).split() for _ in range(200)]
    index = BenchmarkIndex([" ".join(item) for item in items], rule)
    for edits, recall in ((0, 1.0), (rule.edits(size), rule.recall)):
        contexts = [
            [random_prose(rng, rng.choice([0, 30])) for _ in range(2)] for _ in items
        ]
        texts = [
            " ".join([before, *apply_random_edits(rng, item, edits), after])
            for item, (before, after) in zip(items, contexts)
        ]
        leaks = list(index.leaks(texts))
        assert all(
            row == item and distance <= edits for row, item, distance, _, _ in leaks
        )
        assert len(leaks) >= recall * len(items)


@pytest.mark.parametrize("size", [*range(8, 61), 71, 72, 95, 96, 143])
def test_meets_target_recall_for_clustered_and_evenly_spaced_edits(size):
    rng, rule = Random(size), LeakRule()
    items = [random_words(rng, size) for _ in range(50)]
    edits = rule.edits(size)
    index = BenchmarkIndex([" ".join(item) for item in items], rule)
    texts = []
    for step in (1, 3, size // (edits + 1), size // edits):
        start = (size - step * (edits - 1)) // 2
        for n_removed, n_added in ((1, 1), (0, 1), (1, 0)):
            for item in map(list, items):
                for pos in reversed(range(start, start + step * edits, step)):
                    item[pos : pos + n_removed] = random_words(rng, n_added)
                texts.append(" ".join(["before"] * 20 + item + ["after"] * 20))
    matched_rows = [
        row for row, item, *_ in index.leaks(texts) if row % len(items) == item
    ]
    assert len(matched_rows) >= rule.recall * len(texts)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_reports_item_ids_and_spans_for_contaminated_documents_only(spark, block_bytes):
    rng = Random(2)
    short_item, long_item = (" ".join(random_words(rng, size)) for size in (20, 40))
    head = short_item.split()[:10]
    tail = short_item.split()[10:]
    items = [
        (1, short_item),
        (1, short_item),
        (None, long_item),
        (3, "x"),
        (4, None),
        (5, ""),
    ]
    texts = [
        f"{random_prose(rng, 30_000)} {short_item}",
        f"a b {'!! '.join(short_item.upper().split())}. {long_item} {short_item}",
        " ".join([*head, "slipped", *tail]),
        " ".join(head),
        " ".join(tail),
        " ".join(reversed(short_item.split())),
        *EDGE_CASE_TEXTS,
    ]
    benchmark = corpus_frame(spark, "benchmark", items)
    rows = collect_sorted(
        mark_benchmark_leaks(
            documents(spark, texts), benchmark, block_bytes=block_bytes
        )
    )
    assert [row["contaminated"] for row in rows] == [True] * 3 + [False] * (
        len(texts) - 3
    )
    leaks = [[tuple(leak.values()) for leak in row["leaks"]] for row in rows[:4]]
    assert leaks == [
        [(1, 0, 30_000, 30_020)],
        [(None, 0, 22, 62), (1, 0, 2, 22)],
        [(1, 1, 0, 21)],
        [],
    ]


def test_reports_long_quote_as_partial_leak_and_logs_skipped_items(caplog):
    item = random_words(Random(4), 59)
    index = BenchmarkIndex([" ".join(item), "too short", "so is this"], LeakRule())
    texts = [
        " ".join(["a", "b", *part, "c"])
        for part in (item[5:52], item[23:], item[24:], item)
    ]
    assert sorted(index.leaks(texts)) == [
        (0, 0, 12, 2, 49),
        (1, 0, 23, 2, 38),
        (3, 0, 0, 2, 61),
    ]
    assert caplog.messages == ["skipped 2 items of fewer than 8 words"]


def test_empty_benchmark_flags_no_documents(spark):
    marked_df = mark_benchmark_leaks(
        documents(spark, [random_prose(Random(3), 80), None]),
        corpus_frame(spark, "benchmark", []),
    )
    assert column(marked_df, "contaminated") == [False, False]
