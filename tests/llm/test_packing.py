from __future__ import annotations

import os
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from minutebook.llm.packing import balance_steps, pack_documents, pack_tiers
from tests.llm.texts import EDGE_CASE_TEXTS, corpus_frame, documents, random_prose
from tests.rows import collect_dicts, collect_tuples

TIERS = (256, 512, 1024, 2048)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 70), max_size=30),
    st.sampled_from([(4, 8, 16, 32), (2, 16), (16,), (3, 6, 24)]),
)
def test_packs_each_token_once_with_at_most_one_padded_window(lengths, tiers):
    windows = pack_tiers(lengths, tiers)
    tokens = [
        (doc, start + offset)
        for window in windows
        for length, doc, start in window.pieces
        for offset in range(length)
    ]
    assert sorted(tokens) == [
        (doc, pos) for doc, length in enumerate(lengths) for pos in range(length)
    ]
    padding = [
        window.size - sum(piece.length for piece in window.pieces) for window in windows
    ]
    assert all(window.size in tiers for window in windows)
    assert (
        sum(padding) == sum(padding[:1]) == -sum(lengths) % tiers[0]
        and min(padding, default=0) >= 0
    )


def test_long_window_is_filled_from_shorter_tier_and_other_documents_keep_their_tier():
    windows = pack_tiers([1800, 248, 156, 100, 512], TIERS)
    assert [
        (window.size, [piece.length for piece in window.pieces]) for window in windows
    ] == [
        (2048, [1800, 248]),
        (512, [512]),
        (256, [156, 100]),
    ]


def test_steps_balance_tokens_and_attention_cost_across_devices():
    rng = Random(1)
    windows = pack_tiers(
        [1 + int(rng.lognormvariate(6, 1)) for _ in range(6_000)], TIERS
    )
    steps = list(balance_steps(windows, TIERS, devices=4))
    assert sum(map(len, steps)) == len(windows)
    mean_cost_sum = max_cost_sum = partial_steps = 0
    for step in steps:
        assert len({window.size for _, window in step}) == 1
        tokens, costs = np.zeros(4), np.zeros(4)
        for device, window in step:
            tokens[device] += window.size
            costs[device] += window.attention_cost
        mean_cost_sum = mean_cost_sum + costs.mean()
        max_cost_sum = max_cost_sum + costs.max()
        partial_steps = partial_steps + any(tokens != 2048)
    assert partial_steps <= len(TIERS) and mean_cost_sum / max_cost_sum > 0.99


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_concatenated_pieces_match_tokenizer_ids(spark, name):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = [random_prose(rng, rng.choice([3, 60, 700])) for _ in range(60)] + [
        random_prose(rng, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    texts += ["it's <|endoftext|>e\u0301 \u0301x ΟΔΟΣ 1234\u2003I'LL...\r\n"]
    pieces = collect_dicts(
        pack_documents(
            documents(spark, texts).coalesce(2), tokenizer_file(name), end_id=1
        )
    )

    ids = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert (
            piece["start"] == len(ids[piece["doc_id"]])
            and 4 * piece["length"] == len(piece["ids"]) > 0
        )
        ids[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
        sequences[piece["sequence_id"]].append(
            (piece["offset"], piece["length"], piece["context_size"])
        )
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert ids == dict(enumerate(expected))
    assert all(piece["doc_tokens"] == len(ids[piece["doc_id"]]) for piece in pieces)

    padding = 0
    for offsets, lengths, sizes in (
        zip(*sorted(sequence)) for sequence in sequences.values()
    ):
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= sizes[0]
        )
        padding += sizes[0] - sum(lengths)
    assert padding < 2 * TIERS[0]


def test_packs_duplicate_rows_and_null_ids(spark):
    docs = corpus_frame(spark, "documents", [(None, None), (1, "the"), (1, "the")])
    assert collect_tuples(
        pack_documents(docs, tokenizer_file(), end_id=1), "doc_id", "length"
    ) == [(None, 1), (1, 2), (1, 2)]
    with pytest.raises(ValueError, match="divide"):
        pack_documents(docs, tokenizer_file(), end_id=1, tiers=(300, 2048))
