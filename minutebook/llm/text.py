"""Vectorized word, character and n-gram hashing for batches of texts, using flat 64-bit arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
# Non-ASCII punctuation and symbols, plus kana and ideographs, which are written without spaces.
_UNICODE_BREAK_PATTERN = re.compile(
    r"[\x80-\xbf\u2000-\u2bff\u3000-\u30ff\u3400-\u9fff\ufeff-\uff0f\uff1a-\uff20]"
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array, one per text. Row `i` is `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(
        cls, values: np.ndarray, sizes: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_runs(cls, rows: Sequence[np.ndarray]) -> RaggedArray:
        return cls.of_sizes(np.concatenate(rows), [len(row) for row in rows])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.bounds)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by row. The input must align element-wise with `self.values`."""
        non_empty = self.sizes > 0
        row_sums = np.add.reduceat(values, self.bounds[:-1][non_empty])
        totals = np.zeros(len(self), row_sums.dtype)
        totals[non_empty] = row_sums
        return totals

    def ngrams(self, size: int) -> RaggedArray:
        """Hash every n-gram of length `size` within each row. Only the high bits are well mixed."""
        count = max(len(self.values) - size + 1, 0)
        hashes = np.full(count, size, np.uint64) * _MIX_MULTIPLIERS[0]
        for shift in range(size):
            hashes += self.values[shift : shift + count]
            hashes *= _GOLDEN_GAMMA
        cross_row_starts = (self.bounds[1:-1, None] - np.arange(1, size)).ravel()
        is_valid = np.ones(count, bool)
        is_valid[
            cross_row_starts[(cross_row_starts >= 0) & (cross_row_starts < count)]
        ] = False
        return RaggedArray.of_sizes(
            hashes[is_valid], np.maximum(self.sizes - size + 1, 0)
        )

    def buckets(self, bits: int) -> RaggedArray:
        """Map each hash to one of `2 ** bits` buckets using its high bits."""
        return self.with_values((self.values >> np.uint64(64 - bits)).view(np.int64))


class Words:
    """A batch of UTF-8 texts tokenized on ASCII whitespace."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self._data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        is_space = (self._data == 32) | (self._data - np.uint8(9) <= 4)
        edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self._starts = edges[0::2].copy()
        self._sizes = edges[1::2] - edges[0::2]
        self._origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._bounds = np.searchsorted(self._starts, self._origins)

    @classmethod
    def verbatim(cls, texts: Sequence[str]) -> Words:
        return cls([text.encode() for text in texts])

    @classmethod
    def lowered(cls, texts: Sequence[str]) -> Words:
        """Tokenize after lowercasing only ASCII letters, which preserves byte offsets."""
        return cls([text.encode().lower() for text in texts])

    @classmethod
    def normalized(cls, texts: Sequence[str]) -> Words:
        """Tokenize after case folding and replacing punctuation with spaces. Each kana or ideograph is a word."""
        spaced = (
            (
                text
                if text.isascii()
                else _UNICODE_BREAK_PATTERN.sub(_pad_or_blank_match, text)
            )
            for text in texts
        )
        return cls(
            [
                text.casefold().encode().translate(_PUNCTUATION_TO_SPACE)
                for text in spaced
            ]
        )

    def spans(self) -> tuple[RaggedArray, RaggedArray]:
        """Return the start and end byte offsets of each word within its text."""
        starts = self._starts - np.repeat(self._origins[:-1], np.diff(self._bounds))
        return RaggedArray(starts, self._bounds), RaggedArray(
            starts + self._sizes, self._bounds
        )

    def hashes(self) -> RaggedArray:
        """Hash each whole word."""
        hashes = mix(self._read(self._starts, self._sizes)) + self._sizes.view(
            np.uint64
        )
        long_idx = np.flatnonzero(self._sizes > 8)
        extra_blocks = (self._sizes[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        block_hashes = mix(
            self._read(
                self._starts[word_idx] + offsets, self._sizes[word_idx] - offsets
            )
        ) + offsets.view(np.uint64)
        hashes[long_idx] += np.add.reduceat(
            mix(block_hashes), np.cumsum(extra_blocks) - extra_blocks
        )
        return RaggedArray(mix(hashes), self._bounds)

    def stems(self, size: int) -> RaggedArray:
        """Hash the first `size` bytes (at most 8) of each word. Prefix hashes differ from whole-word hashes."""
        prefixes = self._read(self._starts, np.minimum(self._sizes, size))
        return RaggedArray(mix(mix(prefixes) - np.uint64(size)), self._bounds)

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read up to 8 bytes at each start offset as a little-endian uint64."""
        sliding_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def to_code_points(texts: Sequence[str]) -> RaggedArray:
    """Convert texts to code points, padding non-empty texts with a space at each end. Codes below 32 become spaces."""
    padded = [f" {text} " if text else "" for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return RaggedArray.of_sizes(
        np.maximum(code_points, 32, dtype=np.uint64), [len(text) for text in padded]
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudo-random odd multipliers. Each defines a permutation of the 64-bit hash space."""
    return mix(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * _GOLDEN_GAMMA
    ) | np.uint64(1)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each pair in `starts` and `sizes`."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is several times faster than `np.unique`."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def group_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each group of consecutive rows with equal `columns`, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `values` found in `sorted_keys`, and the position of each one's first match."""
    positions = np.searchsorted(sorted_keys, values)
    in_bounds = np.flatnonzero(positions < len(sorted_keys))
    matches = in_bounds[sorted_keys[positions[in_bounds]] == values[in_bounds]]
    return matches, positions[matches]


class HashFilter:
    """A single-hash Bloom filter with no false negatives and a false positive rate of about 1 in 32."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = len(hashes).bit_length() + 2
        self._shift = np.uint64(61 - bits)
        self._seen = np.zeros(1 << bits, np.uint8)
        np.bitwise_or.at(self._seen, *self._locate(hashes))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        byte_offsets, masks = self._locate(hashes)
        return self._seen[byte_offsets] & masks > 0

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_offsets = (hashes >> self._shift).view(np.int64)
        return bit_offsets >> 3, np.uint8(1) << (bit_offsets.astype(np.uint8) & 7)


def _pad_or_blank_match(match: re.Match) -> str:
    return f" {match[0]} " if match[0].isalnum() else " "
