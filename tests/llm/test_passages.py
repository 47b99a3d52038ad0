from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from minutebook import session
from minutebook.llm import alignment, passages, postings
from minutebook.llm.compact_windows import build_compact_windows
from minutebook.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from minutebook.llm.passages import (
    PassageRule,
    duplicate_ranges,
    remove_repeated_passages,
)
from minutebook.llm.text import RaggedArray, Words, odd_multipliers
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    corpus_frame,
    documents,
    apply_random_edits,
    random_words,
    collect_sorted,
    words_of,
)
from tests.rows import collect_tuples


@pytest.mark.parametrize("alphabet", [1, 3, 10_000])
def test_compact_windows_map_each_passage_to_its_min_hash_exactly_once(alphabet):
    rng = np.random.default_rng(0)
    width = 7
    multipliers = odd_multipliers(2, seed=9)
    tokens = RaggedArray.of_runs(
        [
            rng.choice(odd_multipliers(alphabet), size)
            for size in (0, 6, 7, 3_000, 1, 40)
        ]
    )
    starts = [
        start
        for offset, size in zip(tokens.bounds, tokens.sizes)
        for start in range(offset, offset + size - width + 1)
    ]
    for multiplier, windows in zip(
        multipliers, build_compact_windows(tokens, multipliers, width)
    ):
        hashes = tokens.values * multiplier
        actual = [
            (start, hashes[centre])
            for first, last, centre in zip(*windows)
            for start in range(first, last + 1)
        ]
        assert sorted(actual) == [
            (start, hashes[start : start + width].min()) for start in starts
        ]
        assert len(windows.centre) < 0.3 * len(hashes)


def test_removes_only_later_occurrences_of_a_passage(spark):
    rng = Random(1)
    passage, shortest, too_short, self_repeated = (
        " ".join(random_words(rng, size)) for size in (120, 50, 49, 60)
    )
    edited = passage.split()
    edited[40:41], edited[80:80] = ["changed"], ["added"]
    bodies = [
        passage,
        passage,
        " ".join(edited),
        passage.replace("a", "A").replace(" ", "\n\t"),
    ]
    bodies += [
        shortest,
        shortest,
        too_short,
        too_short,
        f"{self_repeated} {self_repeated}",
    ]
    contexts = [
        (" ".join(["😀", *random_words(rng, 70), ""]), " ".join(random_words(rng, 70)))
        for _ in bodies
    ]
    texts = [
        f"{prefix}{body} {suffix}" for body, (prefix, suffix) in zip(bodies, contexts)
    ]

    rows = collect_sorted(
        remove_repeated_passages(
            documents(spark, [*texts, texts[0], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
        )
    )
    assert [row["n_removed_words"] for row in rows[:10]] == [
        0,
        120,
        121,
        120,
        0,
        50,
        0,
        0,
        0,
        261,
    ]
    assert [row["has_repeat"] for row in rows] == [True] * 6 + [False] * 3 + [True] + [
        False
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert [row["text"] for row in rows[9:]] == ["", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for row, text, body, context in zip(rows, texts, bodies, contexts):
        expected = (
            ("".join(context), [f"{body} "]) if row["n_removed_words"] else (text, [])
        )
        assert (
            row["text"],
            [text[span["start"] : span["end"]] for span in row["removed"]],
        ) == expected


def test_keeps_unique_text_between_duplicate_passages(spark):
    rng = Random(2)
    first, unique_text, second = (
        " ".join(random_words(rng, size)) for size in (400, 20, 400)
    )
    rows = collect_sorted(
        remove_repeated_passages(
            documents(spark, [f"{first} {second}", f"{first} {unique_text} {second}"])
        )
    )
    assert rows[1]["text"] == f"{unique_text} "


def test_earlier_fragments_do_not_mask_duplicate_passage(spark):
    rng = Random(3)
    passage = random_words(rng, 60)
    bodies = [passage[start : start + 20] * 3 for start in range(0, 50, 10)] + [
        passage
    ] * 3
    texts = [
        " ".join(random_words(rng, 20) + body + random_words(rng, 20))
        for body in bodies
    ]
    rows = collect_sorted(remove_repeated_passages(documents(spark, texts)))
    assert [row["n_removed_words"] for row in rows] == [0] * 6 + [60, 60]


@pytest.mark.parametrize("decoy", ["scraps", "variants", "beginning"])
def test_near_duplicate_removal_matches_brute_force_despite_earlier_partial_matches(
    spark, decoy
):
    rng = Random(7)
    rule = PassageRule()
    texts = []
    expected = []

    def replace_words(words: list[str], *positions: int) -> list[str]:
        return [
            random_words(rng, 1)[0] if position in positions else word
            for position, word in enumerate(words)
        ]

    for _ in range(40):
        passage = random_words(rng, 80)
        partial_matches = {
            "scraps": [passage[start : start + 30] for start in (0, 25, 50)],
            "variants": [
                replace_words(passage, *range(start, 80, 20)) for start in (4, 11, 18)
            ],
            "beginning": [passage[:52], passage[45:]],
        }[decoy]
        bodies = [
            *partial_matches,
            passage,
            passage,
            replace_words(passage, 55 if decoy == "beginning" else 40),
        ]
        group_texts = [
            " ".join(random_words(rng, 60) + body + random_words(rng, 60))
            for body in bodies
        ]
        shingles = list(Words.lowered(group_texts).hashes().ngrams(rule.shingle_words))
        for index, doc_shingles in enumerate(shingles):
            spans = [
                span
                for source_shingles in shingles[:index]
                for span in duplicate_ranges(doc_shingles, source_shingles, rule)
            ]
            expected.append(
                len(
                    {
                        position
                        for first, last in spans
                        for position in range(first, last + rule.shingle_words)
                    }
                )
            )
        assert expected[-1] == 80
        texts += group_texts
    rows = collect_sorted(remove_repeated_passages(documents(spark, texts)))
    mismatches = sum(
        row["n_removed_words"] != expected_count
        for row, expected_count in zip(rows, expected, strict=True)
    )
    assert mismatches == 0


def test_leaves_no_cross_document_duplicates_and_removes_only_seen_text(spark):
    rng = Random(4)
    rule = PassageRule(min_words=20, shingle_words=3)
    base_passages = [random_words(rng, 80) for _ in range(4)] + [
        ["ha"] * 60,
        random_words(rng, 7) * 9,
    ]

    def sample_fragment() -> list[str]:
        start = rng.randrange(40)
        return rng.choice(base_passages)[
            start : start + rng.randint(5, 45)
        ] + random_words(rng, rng.choice([0, 1, 25]))

    texts = [
        " ".join(word for _ in range(rng.randint(1, 5)) for word in sample_fragment())
        for _ in range(150)
    ]
    doc_id_by_ngram, seen_words = {}, set()
    for row, text in zip(
        collect_sorted(remove_repeated_passages(documents(spark, texts), rule)), texts
    ):
        bounds = [
            0,
            *(bound for span in row["removed"] for bound in span.values()),
            len(text),
        ]
        retained_segments = [
            text[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
        ]
        assert "".join(retained_segments) == row["text"]
        for words in map(words_of, retained_segments):
            for start in range(len(words) - rule.min_words + 1):
                assert (
                    doc_id_by_ngram.setdefault(
                        tuple(words[start : start + rule.min_words]), row["doc_id"]
                    )
                    == row["doc_id"]
                )
        for removed in (
            words_of(text[span["start"] : span["end"]]) for span in row["removed"]
        ):
            assert len(removed) >= rule.min_words and sum(
                word in seen_words for word in removed
            ) >= 0.9 * len(removed)
        seen_words.update(words_of(text))


def test_duplicate_rows_do_not_self_match_and_null_id_sorts_last(spark):
    text, unique_text = (" ".join(random_words(Random(seed), 60)) for seed in (5, 6))
    rows = [(None, text), (3, text), (3, text), (4, unique_text), (4, unique_text)]
    actual = collect_tuples(
        remove_repeated_passages(corpus_frame(spark, "documents", rows)),
        "doc_id",
        "text",
        "has_repeat",
    )
    assert actual == [
        (None, "", True),
        (3, text, True),
        (3, text, True),
        (4, unique_text, False),
        (4, unique_text, False),
    ]


def covered_word_indices(spans, rule: PassageRule) -> set[int]:
    return {
        position
        for first, last in spans
        for position in range(first, last + rule.shingle_words)
    }


@pytest.mark.parametrize("vocabulary", [2, 4, 200])
def test_passage_index_spans_and_sources_match_brute_force(vocabulary, monkeypatch):
    rng = Random(vocabulary)
    rule = PassageRule(min_words=20, shingle_words=4)
    comparisons = []
    monkeypatch.setattr(alignment, "_CELLS_AT_ONCE", 2_000)
    monkeypatch.setattr(
        alignment,
        "duplicate_ranges",
        lambda *args: comparisons.append(1) or duplicate_ranges(*args),
    )
    base_passages = [
        rng.choices(random_words(rng, vocabulary), k=size) for size in (8, 25, 40)
    ] + [["ha"] * 25]
    word_lists = (
        [
            word
            for part in rng.choices(base_passages, k=rng.randint(1, 3))
            for word in part
        ]
        for _ in range(70)
    )
    texts = [
        " ".join(apply_random_edits(rng, words, rng.randint(0, 4)))
        for words in word_lists
    ]
    shingles = Words.lowered(texts).hashes().ngrams(rule.shingle_words)
    index = alignment.PassageIndex(shingles, rule)
    is_unmarked = np.ones(len(texts), bool)
    sources = set()
    for row, doc_shingles in enumerate(shingles):
        spans = [
            list(duplicate_ranges(doc_shingles, shingles[other], rule))
            for other in range(row)
        ]
        sources |= {other for other in range(row) if spans[other]}
        is_retained = np.ones(len(texts[row].split()), bool)
        new_matches = list(
            index.news(
                doc_shingles, np.arange(len(texts)) < row, is_retained, is_unmarked
            )
        )
        assert all((first, last) in spans[other] for other, first, last in new_matches)
        assert covered_word_indices(
            (match[1:] for match in new_matches), rule
        ) == covered_word_indices(sum(spans, []), rule)
        assert set(np.flatnonzero(~is_unmarked)) == sources
    assert vocabulary < 200 or len(comparisons) < 4 * len(texts)


def test_compares_all_retained_variants_without_materializing_pairs(spark, monkeypatch):
    rng = Random(8)
    rule = PassageRule()
    row_counts = []
    original_write = session._write_scratch

    def write_and_count(df, owner):
        scratch_df = original_write(df, owner)
        row_counts.append(scratch_df.count() if "source" in scratch_df.columns else 0)
        return scratch_df

    monkeypatch.setattr(session, "_write_scratch", write_and_count)
    monkeypatch.setattr(passages, "TILE_BYTES", 40_000)
    passage = random_words(rng, 100)
    texts = [" ".join(apply_random_edits(rng, passage, 3)) for _ in range(150)]
    shingles = Words.lowered(texts).hashes().ngrams(rule.shingle_words)
    expected = [
        len(
            covered_word_indices(
                (
                    span
                    for other in range(row)
                    for span in duplicate_ranges(doc_shingles, shingles[other], rule)
                ),
                rule,
            )
        )
        for row, doc_shingles in enumerate(shingles)
    ]
    assert [
        row["n_removed_words"]
        for row in collect_sorted(remove_repeated_passages(documents(spark, texts)))
    ] == expected
    assert max(row_counts) < 10 * len(texts)


def test_postings_resolve_earliest_document_and_shuffle_only_packed_rows(
    spark, monkeypatch
):
    def build_postings(texts, doc_ids, versions):
        keys = Words.lowered(texts).hashes()
        doc_columns = {
            "doc": np.array(doc_ids)[keys.rows],
            "version": np.array(versions)[keys.rows],
        }
        return {"key": keys.values.view(np.int64), **doc_columns}

    def summarize(rows):
        return {name: rows[name].copy() for name in ("doc", "source_doc", "is_shared")}

    rng = Random(9)
    stage_dfs = []
    map_chunks = postings.map_chunks
    monkeypatch.setattr(postings, "POSTINGS_AT_ONCE", 20_000)
    monkeypatch.setattr(
        postings,
        "map_chunks",
        lambda *args: stage_dfs.append(map_chunks(*args)) or stage_dfs[-1],
    )
    vocabulary = random_words(rng, 500)
    word_lists = [
        ["the"] * 300
        + rng.choices(vocabulary, k=3)
        + random_words(rng, 100) * (1 + doc_id % 2)
        for doc_id in range(600)
    ]
    texts_df = select_keyed_texts(documents(spark, map(" ".join, word_lists))).coalesce(
        2
    )
    posting_schema = "key long, doc long, version long"
    output_schema = "doc long, source_doc long, is_shared boolean"
    result_df = postings.summarize_recurring_postings(
        texts_df,
        build_postings,
        posting_schema,
        DOCUMENT_KEY,
        270_000,
        summarize,
        output_schema,
    )

    doc_ids_by_word = defaultdict(list)
    expected = Counter()
    for doc_id, words in enumerate(word_lists):
        for word in words:
            doc_ids_by_word[word].append(doc_id)
    for doc_ids in doc_ids_by_word.values():
        expected.update(
            (doc_id, doc_ids[0], doc_ids[0] != doc_ids[-1])
            for doc_id in doc_ids
            if len(doc_ids) > 1
        )
    assert {
        tuple(row[:3]): row["count"]
        for row in result_df.groupBy(*result_df.columns).count().collect()
    } == expected
    assert stage_dfs[0].count() < 100
    bucket_sizes = (
        stage_dfs[0]
        .filter("receiver >= 0")
        .groupBy("receiver")
        .agg(F.sum(F.length("pack")))
        .collect()
    )
    assert max(size for _, size in bucket_sizes) < 1.5 * min(
        size for _, size in bucket_sizes
    )


def test_small_min_hash_values_do_not_skew_buckets(spark, monkeypatch):
    rng = Random(10)
    stage_dfs = []
    map_chunks = postings.map_chunks
    monkeypatch.setattr(postings, "POSTINGS_AT_ONCE", 2_000)
    monkeypatch.setattr(
        postings,
        "map_chunks",
        lambda *args: stage_dfs.append(map_chunks(*args)) or stage_dfs[-1],
    )
    texts_df = select_keyed_texts(
        documents(spark, [" ".join(random_words(rng, 1_000)) for _ in range(100)])
    )
    passages._find_shared_windows(texts_df, PassageRule())
    bucket_sizes = (
        stage_dfs[0]
        .filter("receiver >= 0")
        .groupBy("receiver")
        .agg(F.sum(F.length("pack")))
        .collect()
    )
    assert len(bucket_sizes) >= 10
    assert max(size for _, size in bucket_sizes) < 1.5 * min(
        size for _, size in bucket_sizes
    )


@pytest.mark.parametrize("depth", [1, 2, 5])
def test_candidate_keys_come_from_retained_later_window_groups_with_enough_collisions(
    depth,
):
    rng = Random(depth)
    packed_windows = []
    removed_spans_by_doc = []
    expected = []
    for _ in range(300):
        first_starts = sorted(
            rng.choices(range(rng.choice([20, 200])), k=rng.randint(0, 25))
        )
        last_starts = [first + rng.randint(0, 12) for first in first_starts]
        windows = [
            (rng.getrandbits(63), *bounds, bounds[1] + 5, rng.random() < 0.8)
            for bounds in zip(first_starts, last_starts)
        ]
        removed_spans = [
            [start, start + rng.randint(5, 40)]
            for start in rng.choices(range(200), k=rng.randint(0, 4))
        ]
        window_groups = []
        for key, first, last, end, is_later in windows:
            if is_later and not any(
                low <= first and end <= high for low, high in removed_spans
            ):
                if not window_groups or all(
                    first > previous_end for _, _, previous_end in window_groups[-1]
                ):
                    window_groups.append([])
                window_groups[-1].append((key, range(first, last + 1), end))
        for group in window_groups:
            if (
                max(
                    Counter(
                        start for _, starts, _ in group for start in starts
                    ).values()
                )
                >= depth
            ):
                expected += [key for key, _, _ in group]
        packed_windows.append(np.array(windows, passages._WINDOW_DTYPE).tobytes())
        removed_spans_by_doc.append(removed_spans or None)
    actual = passages._extract_candidate_keys(
        PassageRule(min_collisions=depth), packed_windows, removed_spans_by_doc
    )
    assert expected and actual["key"].tolist() == expected
