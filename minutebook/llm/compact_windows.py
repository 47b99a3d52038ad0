"""Compact windows: the passages of a text, grouped by the token that determines their min-hash.

In the Cartesian tree of a text's token hashes, each node is the minimum hash of the range that its subtree spans.
Every passage that lies in that range and covers the node has that hash as its min-hash. Subtrees shorter than a
passage are pruned, which leaves about 2 / (passage length + 1) windows per token.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from minutebook.llm.text import RaggedArray, concat_ranges

# Break ties between equal hashes by position times this multiplier, to keep the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = np.uint64((1 << 32) - 1)


class Windows(NamedTuple):
    """Minimum-length passages that start between `first` and `last`, inclusive, have their min-hash at `centre`."""

    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray


def build_compact_windows(
    tokens: RaggedArray, multipliers: np.ndarray, width: int
) -> list[Windows]:
    """Return each hash function's windows for passages of at least `width` tokens, as indexes into `tokens.values`.

    The trees of all texts are built together, top-down and one level at a time.
    """
    positions = concat_ranges(np.zeros(len(tokens), np.int64), tokens.sizes).view(
        np.uint64
    )
    tie_breaks = positions * np.uint64(_HASH_MULTIPLIER) & _LOW_32_MASK
    hash_arrays = (
        tokens.values * multiplier & ~_LOW_32_MASK | tie_breaks
        for multiplier in multipliers
    )
    return [
        _traverse_cartesian_trees(np.append(hashes, np.uint64(0)), tokens.bounds, width)
        for hashes in hash_arrays
    ]


def _traverse_cartesian_trees(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> Windows:
    """Collect windows breadth-first, tracking each subtree's half-open span and the start offset of its text."""
    spans = bounds.repeat(2)[1:-1]
    text_starts = bounds[:-1]
    nodes = [(spans[:0], text_starts[:0])]
    while len(active := np.flatnonzero(spans[1::2] - spans[0::2] >= width)):
        spans = spans.reshape(-1, 2).take(active, axis=0).ravel()
        text_starts = text_starts[active]
        min_hashes = np.minimum.reduceat(hashes, spans)[::2]
        centres = text_starts + (
            min_hashes * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK
        ).view(np.int64)
        nodes.append((spans, centres))
        spans = spans.repeat(2)
        text_starts = text_starts.repeat(2)
        spans[1::4], spans[2::4] = centres, centres + 1
    spans, centre = map(np.concatenate, zip(*nodes))
    left, right = spans[0::2], spans[1::2]
    return Windows(
        np.maximum(left, centre - width + 1), np.minimum(centre, right - width), centre
    )
