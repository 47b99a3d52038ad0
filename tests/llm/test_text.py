"""Test the vectorized text representations against plain Python equivalents."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from minutebook.llm.tasks import chunk_bounds
from minutebook.llm.text import HashFilter, Words, to_code_points, odd_multipliers
from tests.llm.texts import words_of

TEXTS = st.lists(
    st.text("aab \n\t\x00\x1cé\u00a0😀", max_size=40), min_size=1, max_size=6
)
fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def assert_one_to_one(values: list, hashes: list) -> None:
    assert len(values) == len(hashes)
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@fast_settings
@given(TEXTS, st.integers(1, 4))
def test_word_ngrams_map_one_to_one_to_hashes(texts, size):
    expected = [
        list(zip(*(words_of(text)[shift:] for shift in range(size)))) for text in texts
    ]
    ngrams = Words.verbatim(texts).hashes().ngrams(size)
    assert ngrams.sizes.tolist() == [len(doc_ngrams) for doc_ngrams in expected]
    assert_one_to_one(
        [ngram for doc_ngrams in expected for ngram in doc_ngrams],
        ngrams.values.tolist(),
    )


@fast_settings
@given(TEXTS)
def test_spans_are_byte_offsets_of_words(texts):
    for text, starts, ends in zip(texts, *Words.lowered(texts).spans()):
        assert [
            text.encode()[start:end].decode() for start, end in zip(starts, ends)
        ] == words_of(text)


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = [
        "a" * 40,
        "a" * 41,
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    words += ["a" * position + "b" + "a" * (39 - position) for position in range(40)]
    assert_one_to_one(words, Words.verbatim(words).hashes().values.tolist())


def test_normalized_words_ignore_case_and_punctuation_and_split_ideographs():
    actual, expected = Words.normalized(
        ["“Straße”—ÉTÉ,\u00a0it's 漢字。", "strasse été it s 漢 字"]
    ).hashes()
    assert len(expected) == 6 and actual.tolist() == expected.tolist()


def test_to_code_points_normalizes_whitespace_and_pads_with_spaces():
    assert [code_points.tolist() for code_points in to_code_points(["é\n😀", ""])] == [
        [32, 233, 32, 0x1F600, 32],
        [],
    ]


def test_hash_filter_has_no_false_negatives_and_few_false_positives():
    known, unknown = np.split(odd_multipliers(4_000), 2)
    assert (
        HashFilter(known).passes(known).all()
        and HashFilter(known).passes(unknown).mean() < 0.06
    )
    assert not HashFilter(known[:0]).passes(unknown).any()


def test_chunks_cover_all_rows_and_split_after_oversized_row():
    assert list(chunk_bounds([400, 400, 9_000, 0, 400], 1_000)) == [
        (0, 3),
        (3, 4),
        (4, 5),
    ]
    assert list(chunk_bounds([])) == []
