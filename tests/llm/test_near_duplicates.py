from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from minutebook.llm import corpus, near_duplicates
from minutebook.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from minutebook.llm.tasks import map_groups
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    corpus_frame,
    documents,
    apply_random_edits,
    random_words,
    words_of,
)
from tests.rows import collect_tuples

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def deduplicate_brute_force(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingles = []
    for text in texts:
        words = [word.encode().lower() for word in words_of(text)]
        shingles.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    components = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 80 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(shingles[doc_id]), component, component == doc_id)
        for doc_id, component in enumerate(components)
    ]


def generate_near_duplicate_texts(rng: Random) -> list[str | None]:
    """Generate a large cluster near the threshold, a chain of edits, small clusters, and texts sharing only a header."""
    base = random_words(rng, 120)
    header = random_words(rng, 40)
    texts = [apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(150)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    for _ in range(30):
        cluster_base = random_words(rng, rng.randint(20, 200))
        texts += [
            apply_random_edits(rng, cluster_base, rng.randint(0, 5)) for _ in range(3)
        ]
    texts += [header + random_words(rng, rng.randint(1, 12)) for _ in range(40)]
    joined = (
        [" ".join(words) for words in texts]
        + 2 * EDGE_CASE_TEXTS
        + ["A b", "a\tB", "a b c", "É", "é"]
    )
    return rng.sample(joined, len(joined))


@pytest.mark.parametrize(
    "size, block_weight, broadcast_keys", [(5, 250_000, 1_000), (4, 3_000, 0)]
)
def test_groups_match_brute_force(
    spark, monkeypatch, size, block_weight, broadcast_keys
):
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", block_weight)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", broadcast_keys)
    texts = generate_near_duplicate_texts(Random(size))
    result_df = group_near_duplicates(documents(spark, texts), SimilarityConfig(size))
    assert collect_tuples(result_df, *RESULT_COLUMNS) == deduplicate_brute_force(
        texts, size
    )


@pytest.mark.parametrize("with_template", [False, True])
def test_templated_documents_are_not_compared_pairwise(
    spark, monkeypatch, with_template
):
    def map_groups_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return map_groups(df, *args)

    rng, shuffled_row_counts = Random(2), []
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 5_000)
    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    template = random_words(rng, 104)
    texts = [" ".join(template + random_words(rng, 15)) for _ in range(600)] + [
        " ".join(template)
    ] * with_template
    assert group_near_duplicates(documents(spark, texts)).filter("kept").count() == (
        1 if with_template else 600
    )
    assert sum(shuffled_row_counts) < 10 * len(texts)


def test_similarity_threshold_is_exact_and_inclusive(spark):
    rng, texts = Random(1), []
    for n_shared in [80, 79] * 50:
        words = random_words(rng, 104)
        texts += [" ".join(words), " ".join(words[: n_shared + 4])]
    actual = collect_tuples(
        group_near_duplicates(documents(spark, texts)), "doc_id", "kept"
    )
    assert [kept for _, kept in actual] == [True, False, True, True] * 50


def test_handles_duplicate_and_null_ids(spark):
    text = "one two three four five six"
    other_text = "seven eight nine"
    rows = [
        (7, text),
        (7, text),
        (7, "unrelated"),
        (None, text),
        (None, other_text),
        (None, other_text.upper()),
        (9, text),
    ]
    actual = collect_tuples(
        group_near_duplicates(corpus_frame(spark, "documents", rows)), *RESULT_COLUMNS
    )
    assert actual == [
        (None, 1, None, False),
        (None, 1, None, True),
        (None, 2, 7, False),
        (7, 1, 7, True),
        (7, 2, 7, True),
        (7, 2, 7, True),
        (9, 2, 7, False),
    ]


def test_collision_threshold_is_derived_from_miss_rate():
    assert (SimilarityConfig().min_collisions, SimilarityConfig().prefix_size) == (
        79,
        50,
    )
    assert SimilarityConfig(percent=100).prefix_size == 1
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(percent=0)
