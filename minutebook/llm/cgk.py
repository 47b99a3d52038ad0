"""An LSH index for word sequences under edit distance, based on the CGK embedding.

A CGK walk copies the current word to the output, then uses a random bit, determined by the step and that word, to
decide whether to advance. Walks over two sequences diverge after an edit, but the shared randomness soon realigns
them, so a small edit distance becomes a small Hamming distance. Each LSH key samples a few output positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from minutebook.llm.text import HashFilter, mix, odd_multipliers, concat_ranges

POSITIONS_PER_KEY = 4
# Minimum and maximum mean spacing, in steps, between the positions of a key.
POSITION_SPACING = (3, 12)
KEYS_PER_WALK = 8
MAX_WALKS = 256
TRIALS = 2_000


class WindowIndex:
    """Finds the equal-length rows of `patterns` that are within `edits` edits of a text window.

    Walks are added until the target `recall` is met on simulated edits, both randomly placed ones and evenly spaced
    ones of each type, which leave no long run intact. Exact matches are always found.
    """

    def __init__(self, patterns: np.ndarray, edits: int, recall: float) -> None:
        self.size, self.edits = patterns.shape[1], edits
        self._samples: list[np.ndarray] = []
        rng = np.random.default_rng(self.size)
        originals = patterns[rng.integers(len(patterns), size=TRIALS)]
        trials = [
            _apply_random_edits(originals, edits, rng, even_shift)
            for even_shift in (None, -1, 0, 1)
        ]
        found = np.zeros((len(trials), TRIALS), bool)
        while found.mean(axis=1).min() < recall:
            if len(self._samples) == MAX_WALKS:
                raise ValueError(
                    f"a recall of {recall} is out of reach at {edits} edits in {self.size} words"
                )
            self._samples.append(self._draw_positions(rng))
            walk = len(self._samples) - 1
            for edited, is_found in zip(trials, found):
                missed = np.flatnonzero(~is_found)
                keys_match = self._row_keys(originals[missed], walk) == self._row_keys(
                    edited[missed], walk
                )
                is_found[missed] = keys_match.any(axis=0)

        keys = np.concatenate(
            [
                self._row_keys(patterns, walk).ravel()
                for walk in range(len(self._samples))
            ]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._filter = HashFilter(keys)
        self._patterns = (order % len(patterns)).astype(np.int32)

    def collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each walk, yield the window starts in `words` and the indexes of the patterns they collide with."""
        for walk in range(len(self._samples)):
            keys = self._window_keys(words, starts, walk).ravel()
            candidates = np.flatnonzero(self._filter.passes(keys))
            first = np.searchsorted(self._keys, keys[candidates])
            sizes = np.searchsorted(self._keys, keys[candidates], "right") - first
            yield np.repeat(starts[candidates % len(starts)], sizes), self._patterns[
                concat_ranges(first, sizes)
            ]

    def _draw_positions(self, rng: np.random.Generator) -> np.ndarray:
        """Sample each key's positions, stratified over a random output range so that the key spans several words."""
        steps = 2 * self.size - 2
        spacing = rng.uniform(
            *np.minimum(POSITION_SPACING, steps / POSITIONS_PER_KEY), (KEYS_PER_WALK, 1)
        )
        origin = rng.uniform(0, 1, (KEYS_PER_WALK, 1)) * (
            steps - POSITIONS_PER_KEY * spacing
        )
        offsets = np.arange(POSITIONS_PER_KEY) + rng.uniform(
            0, 0.5, (KEYS_PER_WALK, POSITIONS_PER_KEY)
        )
        return (origin + spacing * offsets).astype(np.int64)

    def _row_keys(self, rows: np.ndarray, walk: int) -> np.ndarray:
        return self._window_keys(rows.ravel(), np.arange(len(rows)) * self.size, walk)

    def _window_keys(
        self, words: np.ndarray, starts: np.ndarray, walk: int
    ) -> np.ndarray:
        positions = self._samples[walk]
        embeddings = embed(
            words,
            starts,
            self.size,
            odd_multipliers(positions.max() + 1, seed=2 * walk),
        )
        weights = odd_multipliers(positions.size, seed=2 * walk + 1).reshape(
            *positions.shape, 1
        )
        return (embeddings[positions] * weights).sum(axis=1)


def embed(
    words: np.ndarray, starts: np.ndarray, size: int, multipliers: np.ndarray
) -> np.ndarray:
    """Return CGK embeddings of the `size`-word windows at `starts`, one row per step, padded with their last word."""
    output = np.empty((len(multipliers), len(starts)), np.uint64)
    pointers, last = starts.copy(), starts + size - 1
    for step_output, multiplier in zip(output, multipliers):
        words.take(pointers, out=step_output, mode="clip")
        pointers += (step_output * multiplier).view(np.int64) < 0
        np.minimum(pointers, last, out=pointers)
    return output


def _apply_random_edits(
    rows: np.ndarray, edits: int, rng: np.random.Generator, even_shift: int | None
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, truncating or randomly padding rows to the same length.

    With `even_shift` the edits are evenly spaced and all of one type: -1 inserts, 0 substitutes and 1 deletes.
    """
    num_rows, size = rows.shape
    columns = np.arange(size)
    for edit_number in range(edits, 0, -1):
        if even_shift is None:
            position = rng.integers(size, size=(num_rows, 1))
            shift = rng.integers(-1, 2, size=(num_rows, 1))
        else:
            position = np.full((num_rows, 1), edit_number * size // (edits + 1))
            shift = even_shift
        sources = np.where(
            (columns == position) & (shift < 1),
            size,
            columns + shift * (columns >= position),
        )
        random_words = mix(rng.integers(1 << 62, size=(num_rows, 1), dtype=np.uint64))
        rows = np.take_along_axis(np.hstack([rows, random_words]), sources, axis=1)
    return rows
