"""Find ranges of a passage that are near-duplicates of one or many other passages. Passages are arrays of shingles."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from minutebook.llm.text import RaggedArray, find_sorted, group_bounds, concat_ranges

# A longer run of unmatched shingles is treated as distinct text rather than an edit.
MAX_GAP = 15
# A shingle is common if it occurs in at least 1 / N of the indexed passages.
_COMMON_SHINGLE_FACTOR = 8
_CELLS_AT_ONCE = 1 << 18
# Below this many candidates, aligning them is cheaper than prefiltering them.
_FEW_CANDIDATES = 12
# Below this many candidates, pairwise comparison is cheaper than batch alignment.
_VERY_FEW_CANDIDATES = 5
# Sentinel for a missing shingle, chosen so that no valid position directly follows it.
_ABSENT = -2
_GAP_SENTINEL = (1 << 31) - 1


@dataclass(frozen=True)
class PassageRule:
    """Passages of at least `min_words` are duplicates if the Jaccard similarity of their shingles reaches `percent`.

    A pair is compared if at least `min_collisions` of its `hashes` min-hashes match. At 80 percent similarity, the
    defaults detect a minimum-length passage with probability 0.993; recall is higher for longer or more similar ones.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 5
    min_collisions: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.min_collisions <= self.hashes
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def duplicate_ranges(
    query: np.ndarray, candidate: np.ndarray, rule: PassageRule
) -> Iterator[tuple[int, int]]:
    """Yield the first and last shingle index of each range of `query` with a near-duplicate in `candidate`.

    Ranges start and end on shared shingles. A range that fails the rule is split at its largest alignment gap.
    """
    if len(query) >= rule.width and np.array_equal(query, candidate):
        yield 0, len(query) - 1
        return
    order = np.argsort(candidate, kind="stable")
    query_pos, sorted_pos = find_sorted(candidate[order], query)
    if not len(query_pos) or query_pos[-1] - query_pos[0] + 1 < rule.width:
        return
    candidate_pos = order[sorted_pos]
    gaps = np.diff(query_pos) - 1
    alignment_gaps = np.where(
        gaps > MAX_GAP, np.inf, np.maximum(gaps, np.abs(np.diff(candidate_pos) - 1))
    )
    pending = [(0, len(query_pos) - 1)]
    while pending:
        low, high = pending.pop()
        if query_pos[high] - query_pos[low] + 1 < rule.width:
            continue
        if gaps[low:high].max(initial=0) <= MAX_GAP:
            matched = candidate[
                candidate_pos[low : high + 1]
                .min() : candidate_pos[low : high + 1]
                .max()
                + 1
            ]
            if len(matched) >= rule.width and _are_similar(
                query[query_pos[low] : query_pos[high] + 1], matched, rule
            ):
                yield int(query_pos[low]), int(query_pos[high])
                continue
        widest = np.flatnonzero(
            alignment_gaps[low:high] == alignment_gaps[low:high].max()
        )
        split = low + widest[len(widest) // 2]
        pending += [(split + 1, high), (low, split)]


def _are_similar(query: np.ndarray, candidate: np.ndarray, rule: PassageRule) -> bool:
    if np.array_equal(query, candidate):
        return True
    query_set = set(query.tolist())
    candidate_set = set(candidate.tolist())
    overlap = len(query_set & candidate_set)
    return 100 * overlap >= rule.percent * (
        len(query_set) + len(candidate_set) - overlap
    )


def find_dense_ranges(
    keys: np.ndarray, shared_pos: np.ndarray, rule: PassageRule
) -> list[tuple[int, int]]:
    """Return the merged ranges that would be duplicates if one candidate contained all the `keys` at `shared_pos`.

    `shared_pos` must be sorted. Similarity counts each shingle once, so repeated unshared shingles are not penalized.
    """
    if not len(shared_pos) or shared_pos[-1] - shared_pos[0] + 1 < rule.width:
        return []
    if shared_pos[-1] - shared_pos[0] + 1 == len(shared_pos):
        return [(shared_pos[0], shared_pos[-1])]
    _, inverse, counts = np.unique(
        keys[shared_pos[0] : shared_pos[-1] + 1],
        return_inverse=True,
        return_counts=True,
    )
    gains = np.where(counts[inverse] == 1, -rule.percent, 0)
    gains[shared_pos - shared_pos[0]] = 100 - rule.percent
    prefix_scores = np.cumsum(gains)[shared_pos - shared_pos[0]]
    suffix_max = np.maximum.accumulate(prefix_scores[::-1])[::-1]
    farthest = shared_pos[
        np.searchsorted(-suffix_max, 100 - rule.percent - prefix_scores, "right") - 1
    ]
    is_long_enough = farthest - shared_pos + 1 >= rule.width
    firsts = shared_pos[is_long_enough]
    lasts = np.maximum.accumulate(farthest[is_long_enough])
    is_disjoint = firsts[1:] > lasts[:-1]
    return list(
        zip(
            [*firsts[:1], *firsts[1:][is_disjoint]],
            [*lasts[:-1][is_disjoint], *lasts[-1:]],
        )
    )


class PassageIndex:
    """Inverted index of shingle ranks per passage: a dense table for common shingles, posting lists for the rest.

    A shingle's rank is the number of distinct shingles before its first occurrence in the passage.
    """

    def __init__(self, passages: RaggedArray, rule: PassageRule) -> None:
        self._passages, self._rule = passages, rule
        order = np.argsort(passages.values, kind="stable")
        passage_ids = passages.rows[order]
        group_starts = group_bounds(passages.values[order], passage_ids)[:-1]
        order = order[group_starts]
        self._holders = passage_ids[group_starts]
        self._places = np.sort(order)
        self._new_before = _prefix_sums(
            np.bincount(order, minlength=len(passages.values))
        )
        self._origins = self._new_before[passages.bounds]
        self._lengths = passages.sizes
        self._ranks = (self._new_before[order] - self._origins[self._holders]).astype(
            _smallest_int_dtype(self._lengths.max())
        )

        bounds = group_bounds(passages.values[order])
        self._keys = passages.values[order[bounds[:-1]]]
        self._starts = bounds[:-1]
        self._sizes = np.diff(bounds)
        common = np.flatnonzero(self._sizes * _COMMON_SHINGLE_FACTOR >= len(passages))
        self._lines = np.full(len(self._keys), -1)
        self._lines[common] = np.arange(len(common))
        self._table = np.full(
            (len(common) + 1, len(passages)), _ABSENT, self._ranks.dtype
        )
        table_rows, passage_ids, ranks = self._postings(common)
        self._table[table_rows, passage_ids] = ranks
        self._bits = np.packbits(self._table >= 0, axis=1)

    def holding(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the passages that contain any of the `keys`."""
        _, key_ids = find_sorted(self._keys, keys)
        table_rows = self._lines[key_ids]
        has_key = np.unpackbits(
            np.bitwise_or.reduce(self._bits[table_rows]), count=len(self._passages)
        ).view(bool)
        has_key[self._postings(key_ids[table_rows < 0])[1]] = True
        return has_key

    def news(
        self,
        query: np.ndarray,
        is_candidate: np.ndarray,
        is_uncovered: np.ndarray,
        is_unmarked: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (candidate, first shingle, last shingle) for each new match among the candidates' `duplicate_ranges`.

        A match is new if it has a word that `is_uncovered` or a candidate that `is_unmarked`. Both masks are updated
        in place.
        """
        if len(query) < self._rule.width:
            return
        size = self._rule.shingle_words

        def emit_new_matches(
            candidate: int, spans: Iterable[tuple[int, int]]
        ) -> Iterator[tuple[int, int, int]]:
            for first, last in spans:
                if is_unmarked[candidate] or is_uncovered[first : last + size].any():
                    is_unmarked[candidate] = is_uncovered[first : last + size] = False
                    yield candidate, first, last

        if np.count_nonzero(is_candidate) < _VERY_FEW_CANDIDATES:
            for candidate in np.flatnonzero(is_candidate):
                yield from emit_new_matches(
                    candidate,
                    duplicate_ranges(query, self._passages[candidate], self._rule),
                )
            return
        for candidates, ranks in self._matches(query, is_candidate):
            candidates, ranks = self._screened(
                query, candidates, ranks, is_candidate, is_uncovered, is_unmarked
            )
            if not len(candidates):
                continue
            positions = np.where(
                ranks < 0,
                _ABSENT,
                self._places.take(ranks + self._origins[candidates], mode="clip"),
            )
            pending = self._prospects(
                query,
                candidates,
                np.ascontiguousarray(positions.T),
                is_uncovered,
                is_unmarked,
            )
            while pending.size:
                (candidate, first, last, is_verified), (
                    pending_ids,
                    firsts,
                    lasts,
                    _,
                ) = (pending[:, 0], pending)
                spans = (
                    [(first, last)]
                    if is_verified
                    else duplicate_ranges(query, self._passages[candidate], self._rule)
                )
                yield from emit_new_matches(candidate, spans)
                cum_uncovered = _prefix_sums(is_uncovered)
                is_needed = (
                    cum_uncovered[lasts + size] > cum_uncovered[firsts]
                ) | is_unmarked[pending_ids]
                pending = pending[
                    :,
                    (
                        is_needed
                        if is_verified
                        else is_needed & (pending_ids != candidate)
                    ),
                ]

    def _postings(
        self, key_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the postings for `key_ids` as parallel arrays: index into `key_ids`, passage index and rank."""
        entries = concat_ranges(self._starts[key_ids], self._sizes[key_ids])
        return (
            np.repeat(np.arange(len(key_ids)), self._sizes[key_ids]),
            self._holders[entries],
            self._ranks[entries],
        )

    def _matches(
        self, query: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield growing batches of passages that cover the candidates, with a (query shingle, passage) rank matrix.

        If the common shingles alone cannot form a duplicate, only passages sharing a rare shingle are considered.
        """
        query_pos, key_ids = find_sorted(self._keys, query)
        table_rows = np.full(len(query), -1)
        table_rows[query_pos] = self._lines[key_ids]
        is_rare = table_rows[query_pos] < 0
        rare_indices, passage_ids, rare_ranks = self._postings(key_ids[is_rare])
        if not find_dense_ranges(query, query_pos[~is_rare], self._rule):
            is_candidate = is_candidate & (
                np.bincount(passage_ids, minlength=len(is_candidate)) > 0
            )
        query_pos = query_pos[is_rare][rare_indices]
        start = 0
        batch_size = 8 * _FEW_CANDIDATES
        while len(remaining := start + np.flatnonzero(is_candidate[start:])):
            candidates = remaining[: min(batch_size, _CELLS_AT_ONCE // len(query) + 1)]
            start = candidates[-1] + 1
            batch_size = 4 * len(candidates)
            if start - candidates[0] <= 2 * len(candidates):
                candidates, ranks = (
                    np.arange(candidates[0], start),
                    self._table[table_rows, candidates[0] : start],
                )
            else:
                ranks = self._table[table_rows[:, None], candidates]
            in_batch, columns = find_sorted(candidates, passage_ids)
            ranks[query_pos[in_batch], columns] = rare_ranks[in_batch]
            yield candidates, ranks

    def _screened(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        ranks: np.ndarray,
        is_candidate: np.ndarray,
        is_uncovered: np.ndarray,
        is_unmarked: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter out candidates that cannot produce a new match.

        A range scores 100 per shared shingle minus `percent` per shingle in the union, and needs a non-negative total.
        The candidate's shingle count is bounded below by the range's rank span and by the number of shared shingles.
        """
        rule = self._rule
        divisor = math.gcd(100, self._rule.percent)
        scale = 100 // divisor
        threshold = rule.percent // divisor
        ends = np.arange(rule.width - 1, len(query))
        dtype = _smallest_int_dtype(
            8 * scale * (len(query) + self._lengths[candidates].max())
        )
        is_first = np.bincount(
            np.unique(query, return_index=True)[1], minlength=len(query)
        )
        is_run_start = np.append(True, query[1:] != query[:-1])
        last_uncovered = np.maximum.accumulate(
            np.where(is_uncovered, np.arange(len(is_uncovered)), -1)
        )
        latest_starts = np.minimum(
            ends - rule.width + 1, last_uncovered[ends + rule.shingle_words - 1]
        )
        skipped = np.searchsorted(latest_starts, 0)
        for match_reward, rank_penalty in ((scale, threshold), (scale - threshold, 0)):
            keep_mask = is_candidate[candidates]
            if len(candidates) >= _FEW_CANDIDATES:
                is_present = (ranks >= 0).astype(dtype)
                deltas = (
                    is_present
                    * (match_reward * is_run_start + threshold * is_first).astype(
                        dtype
                    )[:, None]
                )
                deltas -= (threshold * is_first).astype(dtype)[:, None]
                scores = _accumulate_in_place(np.add, deltas)
                scores -= ranks.astype(dtype, copy=False) * dtype(rank_penalty)
                absent_penalty = (1 - is_present) * dtype(np.iinfo(dtype).max // 2)
                prefix_min = _accumulate_in_place(np.minimum, scores + absent_penalty)
                end_scores = (
                    scores - absent_penalty + dtype(match_reward - rank_penalty)
                )[rule.width - 1 :]
                may_add_coverage = (
                    end_scores[skipped:] >= prefix_min[latest_starts[skipped:]]
                ).any(axis=0)
                keep_mask &= may_add_coverage | is_unmarked[candidates] & (
                    end_scores >= prefix_min[: len(end_scores)]
                ).any(axis=0)
            candidates = candidates[keep_mask]
            ranks = ranks.compress(keep_mask, axis=1)
        return candidates, ranks

    def _prospects(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        positions: np.ndarray,
        is_uncovered: np.ndarray,
        is_unmarked: np.ndarray,
    ) -> np.ndarray:
        """Return all ranges that may contain a new match, as (candidate, first shingle, last shingle, is_verified).

        Ranges are split as in `duplicate_ranges`, but vectorized across candidates and over runs of consecutive
        matches. The similarity used is an upper bound, which is exact unless a passage has repeated shingles.
        """
        rule = self._rule
        cum_uncovered = _prefix_sums(is_uncovered)
        is_same_length = self._lengths[candidates] == len(query)
        row, first, last, candidate_first = _find_consecutive_runs(positions)
        candidate_first = np.append(candidate_first, 0)
        candidate_end = candidate_first + np.append(last - first + 1, 0)
        gaps = first[1:] - last[:-1] - 1
        alignment_gaps = np.where(
            gaps > MAX_GAP,
            _GAP_SENTINEL,
            np.maximum(gaps, np.abs(candidate_first[1:-1] - candidate_end[:-2])),
        )
        alignment_gaps = np.append(alignment_gaps, 0)
        sorted_gaps = np.sort(alignment_gaps << 32 | np.arange(len(alignment_gaps)))

        key_order = np.argsort(query, kind="stable")
        key_bounds = group_bounds(query[key_order])
        cum_first_seen, cum_last_seen = (
            _prefix_sums(np.bincount(key_order[ends], minlength=len(query)))
            for ends in (key_bounds[:-1], key_bounds[1:] - 1)
        )
        cum_matched = _prefix_sums(last - first + 1)
        cum_distinct_matched = _prefix_sums(
            cum_first_seen[last + 1] - cum_first_seen[first]
        )

        bounds = group_bounds(row)
        results = [np.empty((4, 0), np.int64)]
        low, high = bounds[:-1], bounds[1:] - 1
        while True:
            is_needed = (
                cum_uncovered[last[high] + rule.shingle_words]
                > cum_uncovered[first[low]]
            ) | is_unmarked[candidates[row[low]]]
            is_needed &= last[high] - first[low] + 1 >= rule.width
            if not is_needed.any():
                return np.hstack(results)
            low, high = low[is_needed], high[is_needed]
            start, end = first[low], last[high] + 1
            max_gap = np.where(
                low < high, _reduce_ranges(np.maximum, alignment_gaps, low, high), 0
            )
            span_start = _reduce_ranges(np.minimum, candidate_first, low, high + 1)
            span_end = _reduce_ranges(np.maximum, candidate_end, low, high + 1)
            span_distinct = self._new_before[span_end] - self._new_before[span_start]
            distinct_matched = (
                cum_distinct_matched[high + 1] - cum_distinct_matched[low]
            )
            overlap = np.minimum(
                np.minimum(
                    cum_matched[high + 1] - cum_matched[low],
                    distinct_matched + cum_first_seen[start] - cum_last_seen[start],
                ),
                span_distinct,
            )
            may_pass = 100 * overlap >= rule.percent * (
                span_distinct
                + cum_first_seen[end]
                - cum_first_seen[start]
                - distinct_matched
            )
            may_pass &= (max_gap < _GAP_SENTINEL) & (
                span_end - span_start >= rule.width
            )
            may_pass |= (
                cum_matched[high + 1] - cum_matched[low] == len(query)
            ) & is_same_length[row[low]]
            is_verified = (span_distinct == span_end - span_start) & (
                cum_first_seen[end] - cum_first_seen[start] == end - start
            )
            results.append(
                np.stack([candidates[row[low]], start, end - 1, is_verified])[
                    :, may_pass
                ]
            )

            should_split = ~may_pass & (low < high)
            low = low[should_split]
            high = high[should_split]
            max_gap = max_gap[should_split] << 32
            middle = (
                np.searchsorted(sorted_gaps, max_gap | low)
                + np.searchsorted(sorted_gaps, max_gap | high)
            ) // 2
            split = sorted_gaps[middle] - max_gap
            low = np.column_stack([low, split + 1]).ravel()
            high = np.column_stack([split, high]).ravel()


def _find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return (row, first column, last column, first position) for each run of consecutive positions in a row."""
    is_present = positions >= 0
    is_boundary = np.ones((len(positions), positions.shape[1] + 1), bool)
    np.not_equal(positions[:, 1:], positions[:, :-1] + 1, out=is_boundary[:, 1:-1])
    starts = np.flatnonzero(is_present & is_boundary[:, :-1])
    ends = np.flatnonzero(is_present & is_boundary[:, 1:])
    row = starts // positions.shape[1]
    return (
        row,
        starts - row * positions.shape[1],
        ends - row * positions.shape[1],
        positions.ravel()[starts],
    )


def _smallest_int_dtype(max_value: int) -> type[np.signedinteger]:
    return next(
        dtype
        for dtype in (np.int16, np.int32, np.int64)
        if max_value <= np.iinfo(dtype).max
    )


def _accumulate_in_place(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Accumulate along axis 0 in place. Operating on whole rows is several times faster than `ufunc.accumulate`."""
    step = math.isqrt(len(values))
    for offset in range(1, step):
        rows = values[offset::step]
        ufunc(values[offset - 1 :: step][: len(rows)], rows, out=rows)
    for start in range(step, len(values), step):
        ufunc(
            values[start : start + step],
            values[start - 1],
            out=values[start : start + step],
        )
    return values


def _reduce_ranges(
    ufunc: np.ufunc, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return ufunc.reduceat(values, np.column_stack([starts, ends]).ravel())[::2]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of `values`, followed by the total."""
    return np.concatenate([[0], np.cumsum(values)])
