"""Shingle sets, MinHash signatures and task-local posting list merging."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from minutebook.llm.tasks import Columns
from minutebook.llm.text import (
    RaggedArray,
    Words,
    distinct,
    mix,
    odd_multipliers,
    concat_ranges,
)

_COORDINATE_BITS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two sets of `shingle_words`-word shingles match if their Jaccard similarity is at least `percent` / 100.

    `miss_rate` is the probability that a pair exactly at the threshold has too few collisions to become a candidate.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.percent <= 100
            and 0 < self.hashes <= 1 << _COORDINATE_BITS
        ):
            raise ValueError(f"out of range: {self}")

    @cached_property
    def min_collisions(self) -> int:
        p, n = self.percent / 100, self.hashes
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    @property
    def prefix_size(self) -> int:
        return self.hashes - self.min_collisions + 1

    def holds(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size_sum - overlap)


def build_shingle_sets(texts: Sequence[str], shingle_size: int) -> RaggedArray:
    """Return the sorted hashes of each text's distinct shingles."""
    word_hashes = Words.lowered(texts).hashes()
    shingles = word_hashes.ngrams(shingle_size)
    sets = [distinct(hashes) for hashes in shingles.with_values(mix(shingles.values))]
    for row in np.flatnonzero(
        (word_hashes.sizes > 0) & (word_hashes.sizes < shingle_size)
    ):
        sets[row] = mix(
            RaggedArray.of_runs([word_hashes[row]]).ngrams(len(word_hashes[row])).values
        )
    return RaggedArray.of_runs(sets)


def sign(similarity: SimilarityConfig, texts: Sequence[str]) -> Columns:
    """Return each shingle set's size, 128-bit digest and MinHash signature as packed (value, coordinate) keys."""
    sets = build_shingle_sets(texts, similarity.shingle_words)
    non_empty = sets.sizes > 0
    starts = sets.bounds[:-1][non_empty]
    permuted = np.empty_like(sets.values)
    min_hashes = np.zeros((len(sets), similarity.hashes), np.uint64)
    for coordinate, multiplier in enumerate(odd_multipliers(similarity.hashes)):
        min_hashes[non_empty, coordinate] = np.minimum.reduceat(
            np.multiply(sets.values, multiplier, out=permuted), starts
        )
    keys = min_hashes << np.uint64(_COORDINATE_BITS) | np.arange(
        similarity.hashes, dtype=np.uint64
    )
    digests = np.stack([sets.sums(sets.values), sets.sums(mix(sets.values))], axis=1)
    return {
        "size": sets.sizes,
        "content": [digest.tobytes() for digest in digests],
        "keys": list(keys.view(np.int64)),
    }


def merge_lists(
    similarity: SimilarityConfig, rows: list[dict]
) -> Iterator[tuple[int, int]]:
    """Match a tile's probe sets to its indexed sets, and yield (node, component representative) per matched set."""
    tile_index = _TileIndex(rows, similarity)
    nodes = np.array([row["node"] for row in rows])
    components = nodes.copy()
    for probe in (index for index, row in enumerate(rows) if row["probes"]):
        candidates = tile_index.candidates(
            probe, rows[probe]["lists"], skip=components == components[probe]
        )
        batch_size = 1
        while len(candidates):
            for match_index in tile_index.confirmed(probe, candidates[:batch_size]):
                components[components == components[probe]] = components[match_index]
            candidates = candidates[batch_size:]
            batch_size = min(8 * batch_size, 512)
            candidates = candidates[components[candidates] != components[probe]]
    edges = {
        (node, root)
        for node, root in zip(nodes.tolist(), components.tolist())
        if node != root
    }
    yield from edges | {(root, root) for _, root in edges}


class _TileIndex:
    """An in-memory inverted index over one tile's rows, with their signatures and full shingle sets."""

    def __init__(self, rows: list[dict], similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        self._signatures = np.array([row["keys"] for row in rows])
        posting_lists = defaultdict(list)
        for index, row in enumerate(rows):
            for key in row["lists"] if row["posted"] else ():
                posting_lists[key].append(index)
        self._lists = {key: np.array(entries) for key, entries in posting_lists.items()}

        sets = build_shingle_sets(
            [row["text"] for row in rows], similarity.shingle_words
        )
        _, shingle_ids, doc_frequencies = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        self._sets = sets.with_values(shingle_ids)
        self._sizes = sets.sizes
        self._shareable = sets.sums((doc_frequencies[shingle_ids] > 1).astype(np.int64))
        self._marks = np.zeros(len(doc_frequencies), np.int32)

    def candidates(self, probe: int, keys: list[int], skip: np.ndarray) -> np.ndarray:
        """Return sets in the probe's posting lists with at least `min_collisions` collisions, highest count first."""
        in_lists = np.zeros(len(skip), bool)
        for key in self._lists.keys() & keys:
            in_lists[self._lists[key]] = True
        indices = np.flatnonzero(in_lists & ~skip)
        max_overlap = np.minimum(self._shareable[indices], self._shareable[probe])
        indices = indices[
            self._similarity.holds(
                max_overlap, self._sizes[indices] + self._sizes[probe]
            )
        ]
        collisions = (self._signatures[indices] == self._signatures[probe]).sum(axis=1)
        return indices[
            np.argsort(-collisions)[
                : np.count_nonzero(collisions >= self._similarity.min_collisions)
            ]
        ]

    def confirmed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` whose exact Jaccard similarity to the probe meets the threshold."""
        sizes = self._sizes[candidates]
        self._marks[self._sets[probe]] = 1
        hits = self._marks[
            self._sets.values[concat_ranges(self._sets.bounds[candidates], sizes)]
        ]
        self._marks[self._sets[probe]] = 0
        overlaps = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[self._similarity.holds(overlaps, sizes + self._sizes[probe])]
