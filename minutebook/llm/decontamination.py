"""Find benchmark items that have leaked into documents, even after edits.

Texts are sequences of case-folded words without punctuation. Item-sized windows of each document are looked up in
a CGK index of the items, and every hit is verified by exact edit distance. The index is broadcast and the corpus is
only scanned. A benchmark too large for one broadcast is searched a block at a time.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.llm.cgk import WindowIndex
from minutebook.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_document_results,
)
from minutebook.llm.tasks import Columns, rows_to_columns, flat_map_chunks
from minutebook.llm.text import HashFilter, RaggedArray, Words, distinct, find_sorted
from minutebook.session import materialize, scratch_tables

# An item is covered by windows of one of these sizes.
WINDOW_SIZES = (4, 6, 8, 11, 15, 20, 27, 36, 48)
WINDOW_BATCH_SIZE = 4_096
_LEAK_FIELDS = ("item_id", "edits", "start_word", "end_word")


@dataclass(frozen=True)
class LeakRule:
    """An item has leaked if a passage differs from it by at most `edit_percent` of its words.

    `recall` is the index's target recall for leaks at exactly that edit distance. Items of fewer than `min_words`
    words can match by chance, so they are skipped and their count is logged as a warning. An exact quote of at least
    `quote_words` consecutive words counts as a partial leak.
    """

    edit_percent: int = 20
    recall: float = 0.99
    min_words: int = 8
    quote_words: int = 36

    def __post_init__(self) -> None:
        min_length = min(self.min_words, self.quote_words)
        if not (
            0 <= self.edit_percent < 50
            and 0 < self.recall <= 1
            and min_length >= WINDOW_SIZES[0]
        ):
            raise ValueError(f"out of range: {self}")

    def edits(self, num_words: int) -> int:
        return num_words * self.edit_percent // 100

    def window(self, num_words: int) -> tuple[int, int]:
        """Return an item's window size and the maximum number of edits in a leak's least edited window.

        The edit budget is divided only among disjoint windows. Choose the largest size whose per-window edit rate is
        at most 4 / 3 of the item's, falling back to the size with the lowest rate.
        """
        choices = [
            (size, self.edits(num_words) // (num_words // size))
            for size in WINDOW_SIZES
            if size <= num_words
        ]
        eligible = [
            (size, edits)
            for size, edits in choices
            if 300 * edits <= 4 * self.edit_percent * size
        ]
        return (
            max(eligible)
            if eligible
            else min(choices, key=lambda choice: choice[1] / choice[0])
        )


def mark_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of the `benchmark` items (`item_id`, `text`) in each document.

    Each leak has the item id, `edits` and the word range of the closest match, the earliest on a tie. For a partial
    leak, the range is that of the longest quote and `edits` counts the item's remaining words.

    Null and empty texts never match. Null, short and duplicate items are ignored, and an empty benchmark flags
    nothing. Duplicate rows get identical results, other columns pass through unless an output column has the same
    name, and empty input returns no rows.

    The corpus is scanned once per `block_bytes` of items. A block's index uses many times that much memory per worker.
    """
    with scratch_tables(docs.sparkSession) as write_scratch:
        matches = reduce(
            DataFrame.union,
            (
                _find_leaks(docs, block, rule)
                for block in _blocks(benchmark, block_bytes)
            ),
        )
        leaks = F.sort_array(F.collect_set(F.struct(*_LEAK_FIELDS)))
        results = write_scratch(
            matches.groupBy(*DOCUMENT_KEY).agg(leaks.alias("leaks"))
        )

    def derive_columns(row: Column) -> dict[str, Column]:
        empty_leaks = F.array().cast(results.schema["leaks"].dataType)
        return {
            "contaminated": row.isNotNull(),
            "leaks": F.coalesce(row["leaks"], empty_leaks),
        }

    return join_document_results(docs, results, derive_columns)


class BenchmarkIndex:
    """One block of benchmark items, split into windows and indexed by window size."""

    def __init__(self, texts: Sequence[str], rule: LeakRule) -> None:
        self._rule = rule
        self._items = Words.normalized(texts).hashes()
        self._grams = {
            size: HashFilter(self._items.ngrams(size).values) for size in (2, 3)
        }
        quotes = self._items.ngrams(rule.quote_words)
        order = np.argsort(quotes.values)
        order = order[self._items.sizes[quotes.rows[order]] >= rule.min_words]
        self._quotes = quotes.values[order]
        self._quoted_items = quotes.rows[order]
        self._quote_offsets = order - quotes.bounds[self._quoted_items]
        if skipped := np.count_nonzero(self._items.sizes < rule.min_words):
            logging.getLogger(__name__).warning(
                "skipped %d items of fewer than %d words", skipped, rule.min_words
            )
        windows_by_size = defaultdict(list)
        max_edits = defaultdict(int)
        for item, length in enumerate(self._items.sizes.tolist()):
            if length >= rule.min_words:
                size, edits = rule.window(length)
                windows_by_size[size] += [
                    (item, min(offset, length - size))
                    for offset in range(0, length, size)
                ]
                max_edits[size] = max(max_edits[size], edits)
        self._tiers = []
        for size, windows in sorted(windows_by_size.items()):
            patterns = np.array(
                [self._items[item][offset : offset + size] for item, offset in windows]
            )
            self._tiers.append(
                (WindowIndex(patterns, max_edits[size], rule.recall), np.array(windows))
            )

    def leaks(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text, item, edits, start word, exclusive end word) for the closest match of each leaked item."""
        words = Words.normalized(texts).hashes()
        closest = {}
        for row, item, low, high in self._candidates(words):
            pattern = self._items[item].tolist()
            passage = words[row][low:high].tolist()
            if match := find_closest_passage(
                pattern, passage, self._rule.edits(len(pattern))
            ):
                edits, start, end = match
                closest[row, item] = min(
                    closest.get((row, item), (math.inf,)),
                    (edits, low + start, low + end),
                )
        return (
            (*pair, *match)
            for pair, match in (self._longest_quotes(words) | closest).items()
        )

    def _longest_quotes(
        self, words: RaggedArray
    ) -> dict[tuple[int, int], tuple[int, int, int]]:
        """Map (text, item) to its longest exact quote, if any: (unquoted item word count, start, exclusive end)."""
        size, longest = self._rule.quote_words, {}
        trigrams = words.ngrams(3)
        matched = np.flatnonzero(self._grams[3].passes(trigrams.values))
        run_ends = matched[size - 3 :][
            matched[size - 3 :] - matched[: 3 - size] == size - 3
        ]
        for row in distinct(
            np.searchsorted(trigrams.bounds, run_ends, "right") - 1
        ).tolist():
            starts, firsts = find_sorted(
                self._quotes, RaggedArray.of_runs([words[row]]).ngrams(size).values
            )
            run_starts = {}
            for start, first in zip(starts.tolist(), firsts):
                entries = slice(
                    first, np.searchsorted(self._quotes, self._quotes[first], "right")
                )
                for item, offset in zip(
                    self._quoted_items[entries].tolist(),
                    self._quote_offsets[entries].tolist(),
                ):
                    run_start = run_starts[item, offset, start] = run_starts.pop(
                        (item, offset - 1, start - 1), start
                    )
                    quote = (
                        len(self._items[item]) - (start + size - run_start),
                        run_start,
                        start + size,
                    )
                    longest[row, item] = min(longest.get((row, item), quote), quote)
        return longest

    def _candidates(self, words: RaggedArray) -> list[list[int]]:
        """Return [text, item, low, high] for each candidate word range, by padding hits and merging overlaps."""
        spans: list[list[int]] = []
        for row, item, start in sorted(self._hits(words)):
            length = len(self._items[item])
            margin = 2 * self._rule.edits(length) + length // 2
            if (
                spans
                and spans[-1][:2] == [row, item]
                and start - margin <= spans[-1][3]
            ):
                spans[-1][3] = start + length + margin
            else:
                spans.append(
                    [row, item, max(start - margin, 0), start + length + margin]
                )
        return spans

    def _hits(self, words: RaggedArray) -> set[tuple[int, int, int]]:
        """Return (text, item, estimated start word of the item) for every LSH collision."""
        padding = np.zeros(WINDOW_SIZES[-1], np.uint64)
        padded = RaggedArray.of_runs(
            [np.concatenate([text_words, padding]) for text_words in words]
        )
        flat = RaggedArray.of_runs([padded.values])
        match_masks = {
            n: ngram_filter.passes(flat.ngrams(n).values)
            for n, ngram_filter in self._grams.items()
        }
        cum_matches = {
            n: np.cumsum(np.append(False, mask)) for n, mask in match_masks.items()
        }
        hits = set()
        for index, windows in self._tiers:
            candidate_starts = self._possible_starts(
                cum_matches, index.size, index.edits
            )
            for low in range(0, len(candidate_starts), WINDOW_BATCH_SIZE):
                collisions = index.collisions(
                    padded.values, candidate_starts[low : low + WINDOW_BATCH_SIZE]
                )
                pairs = distinct(
                    np.concatenate(
                        [
                            starts * len(windows) + patterns
                            for starts, patterns in collisions
                        ]
                    )
                )
                starts, (items, offsets) = (
                    pairs // len(windows),
                    windows[pairs % len(windows)].T,
                )
                rows = np.searchsorted(padded.bounds, starts, "right") - 1
                hits.update(
                    zip(
                        rows.tolist(),
                        items.tolist(),
                        (starts - padded.bounds[rows] - offsets).tolist(),
                    )
                )
        return hits

    def _possible_starts(
        self, cum_matches: dict[int, np.ndarray], size: int, edits: int
    ) -> np.ndarray:
        """Return the window starts that pass the count filter, given cumulative counts of n-grams found in any item.

        An edit changes at most n of a window's n-grams, so a window with too few matching ones cannot match any item.
        """
        masks = []
        for n, counts in cum_matches.items():
            num_ngrams = size - n + 1
            masks.append(
                counts[num_ngrams:] - counts[:-num_ngrams] >= num_ngrams - n * edits
            )
        return np.flatnonzero(np.logical_and.reduce(masks))


def find_closest_passage(
    pattern: list[int], words: list[int], max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edits, start, end) of the first closest match for `pattern` in `words`, or None if over `max_edits`."""
    if sum(map(set(words).__contains__, pattern)) < len(pattern) - max_edits:
        return None
    edits, end = min(_iter_edit_distances(pattern, words))
    if edits > max_edits:
        return None
    return (
        edits,
        end - min(_iter_edit_distances(pattern[::-1], words[:end][::-1]))[1],
        end,
    )


def _iter_edit_distances(
    pattern: list[int], words: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield (minimum edit distance, end) for each passage end in `words`, using Myers' bit-parallel algorithm."""
    word_masks: dict[int, int] = {}
    for index, word in enumerate(pattern):
        word_masks[word] = word_masks.get(word, 0) | 1 << index
    distance = len(pattern)
    high_bit = 1 << len(pattern) - 1
    full_mask = v_pos = 2 * high_bit - 1
    v_neg = 0
    for end, word in enumerate(words, 1):
        matches = word_masks.get(word, 0)
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        yield distance, end


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list]:
    """Yield the distinct items in blocks of about `block_bytes`. An empty benchmark yields one empty block."""
    items = materialize(
        benchmark.select("item_id", "text").filter("text is not null").distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )
    for block in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        yield sorted(block_items.collect(), key=lambda item: item.text)


def _find_leaks(docs: DataFrame, items: list, rule: LeakRule) -> DataFrame:
    index_and_ids = BenchmarkIndex([item.text for item in items], rule), [
        item.item_id for item in items
    ]
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index_and_ids)

    def search(texts: list[str], ids: list[int], versions: list[int]) -> Columns:
        index, item_ids = broadcast_index.value
        matches = [
            (ids[row], versions[row], item_ids[item], *match)
            for row, item, *match in index.leaks(texts)
        ]
        return rows_to_columns(matches, *DOCUMENT_KEY, *_LEAK_FIELDS)

    leaks = materialize(
        flat_map_chunks(
            select_keyed_texts(docs),
            search,
            ", ".join(f"{name} long" for name in DOCUMENT_KEY + _LEAK_FIELDS),
        )
    )
    broadcast_index.destroy()
    return leaks
