"""Pack tokenized documents into training sequences of several context sizes.

Attention cost is quadratic in context size, so short documents should not be placed in long windows. Each document is
assigned to the smallest tier that fits it, each tier is packed best-fit, and the remaining space is filled from the
smaller tiers. Windows of the same tier and similar attention cost are then grouped into data-parallel training steps.

Each task packs its own partition in pools of a few million tokens. Padding per pool is less than one window of the
smallest tier, so there is no need to shuffle texts or tokens.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count, pairwise
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame

from minutebook.llm.tasks import Columns, rows_to_columns, map_chunks
from minutebook.llm.tokens import ID_BYTES, encoder_for

POOL_TOKENS = 1 << 22
_NUMBERS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "context_size",
    "step_id",
    "device",
)
_length = attrgetter("length")
_gap = attrgetter("gap")


class DocumentSegment(NamedTuple):
    length: int
    document: int
    start: int

    def split(self, length: int) -> tuple[DocumentSegment, DocumentSegment]:
        return self._replace(length=length), DocumentSegment(
            self.length - length, self.document, self.start + length
        )


@dataclass
class ContextWindow:
    size: int
    gap: int
    pieces: list[DocumentSegment] = field(default_factory=list)

    def add(self, segment: DocumentSegment) -> None:
        self.pieces.append(segment)
        self.gap -= segment.length

    @property
    def attention_cost(self) -> int:
        return sum(segment.length**2 for segment in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    tiers: Sequence[int] = (256, 512, 1024, 2048),
    devices: int = 8,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document segment.

    `end_id` is appended to each document, and every token belongs to exactly one segment. Each row holds the token
    `ids` as little-endian 32-bit integers, the segment's `start` and `length` within the `doc_tokens` of `doc_id`,
    and its `offset` in sequence `sequence_id`. A sequence is trained at `context_size` on one `device` in step
    `step_id`. Each tier must evenly divide the next. `tokenizer_file` is read on the driver.

    Null or empty text produces only `end_id`. All rows are packed, including duplicates and null ids; other columns
    are ignored. Ties in document length are broken deterministically. Empty input returns no rows.
    """
    if (
        not tiers
        or tiers[0] < 1
        or devices < 1
        or any(low >= high or high % low for low, high in pairwise(tiers))
    ):
        raise ValueError(
            "devices must be positive, and tiers must rise and each divide the next"
        )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos = end_id.to_bytes(ID_BYTES, "little")

    def pack_partition(chunks: Iterator[tuple[list, list]]) -> Iterator[Columns]:
        encode = encoder_for(tokenizer_bc.value).encode
        documents = (
            (doc_id, ids + eos)
            for texts, doc_ids in chunks
            for doc_id, ids in zip(doc_ids, encode(texts))
        )
        first_id = TaskContext.get().partitionId() << 32
        sequence_ids = count(first_id)
        step_ids = count(first_id)
        for pool in _iter_document_pools(documents):
            windows = pack_tiers([len(ids) // ID_BYTES for _, ids in pool], tiers)
            rows = [
                (*row, window.size, step_id, device, ids)
                for step, step_id in zip(
                    balance_steps(windows, tiers, devices), step_ids
                )
                for device, window in step
                for *row, ids in _iter_segment_rows(window, next(sequence_ids), pool)
            ]
            yield rows_to_columns(rows, *_NUMBERS, "ids")

    schema = ", ".join([*(f"{name} long" for name in _NUMBERS), "ids binary"])
    return map_chunks(docs.select("text", "doc_id"), pack_partition, schema, 2 << 20)


def pack_tiers(lengths: Sequence[int], tiers: Sequence[int]) -> list[ContextWindow]:
    """Pack documents of the given lengths into windows. Only the first is padded, by less than the smallest tier."""
    pending = [
        DocumentSegment(length, doc_index, 0)
        for doc_index, length in enumerate(lengths)
    ]
    padding = -sum(lengths) % tiers[0]
    packed: list[ContextWindow] = []
    for smaller_size, size in reversed(list(pairwise([0, *tiers]))):
        pending = sorted(
            part for segment in pending for part in _split_segment(segment, size)
        )
        boundary = bisect_right(pending, smaller_size, key=_length)
        tier_segments, pending = pending[boundary:], pending[:boundary]
        unfilled = deque(_pack_best_fit(tier_segments, size))
        if padding and unfilled and not packed:
            unfilled.appendleft(ContextWindow(size, size - padding))
        while unfilled:
            window = unfilled.popleft()
            while window.gap and (pending or unfilled):
                # Once the smaller tiers are exhausted, redistribute the segments of this tier's least-filled window.
                pending = pending or sorted(unfilled.pop().pieces)
                window.add(_pop_fitting_segment(pending, window.gap))
            if window.gap:
                pending = window.pieces
            else:
                packed.append(window)
    return packed


def balance_steps(
    windows: Sequence[ContextWindow], tiers: Sequence[int], devices: int
) -> Iterator[list[tuple[int, ContextWindow]]]:
    """Yield single-tier steps as lists of (device, window), with equal tokens and similar cost per device.

    Windows are assigned to devices in snake order by descending attention cost. A tier's last step may be partial.
    """
    order = [*range(devices), *reversed(range(devices))]
    for size in tiers:
        ranked = sorted(
            (win for win in windows if win.size == size),
            key=attrgetter("attention_cost"),
            reverse=True,
        )
        per_step = devices * tiers[-1] // size
        for start in range(0, len(ranked), per_step):
            yield [
                (order[rank % len(order)], win)
                for rank, win in enumerate(ranked[start : start + per_step])
            ]


def _iter_document_pools(
    documents: Iterable[tuple[int, bytes]],
) -> Iterator[list[tuple[int, bytes]]]:
    pool, pool_bytes = [], 0
    for document in documents:
        pool.append(document)
        pool_bytes += len(document[1])
        if pool_bytes >= POOL_TOKENS * ID_BYTES:
            yield pool
            pool, pool_bytes = [], 0
    yield pool


def _split_segment(segment: DocumentSegment, size: int) -> Iterator[DocumentSegment]:
    while segment.length > size:
        head, segment = segment.split(size)
        yield head
    yield segment


def _pack_best_fit(
    segments: Sequence[DocumentSegment], size: int
) -> list[ContextWindow]:
    """Pack sorted segments using best-fit decreasing and return the windows, fullest first."""
    windows: list[ContextWindow] = []
    for segment in reversed(segments):
        best_index = bisect_left(windows, segment.length, key=_gap)
        window = (
            windows.pop(best_index)
            if best_index < len(windows)
            else ContextWindow(size, size)
        )
        window.add(segment)
        insort(windows, window, key=_gap)
    return windows


def _pop_fitting_segment(pending: list[DocumentSegment], gap: int) -> DocumentSegment:
    """Pop the longest segment that fits `gap` from a sorted list. If none fits, split off a prefix of the shortest."""
    num_fitting = bisect_right(pending, gap, key=_length)
    if num_fitting:
        return pending.pop(num_fitting - 1)
    head, pending[0] = pending[0].split(gap)
    return head


def _iter_segment_rows(
    window: ContextWindow, sequence_id: int, pool: Sequence[tuple[int, bytes]]
) -> Iterator[tuple]:
    offset = 0
    for length, doc_index, start in window.pieces:
        doc_id, ids = pool[doc_index]
        segment_ids = ids[ID_BYTES * start : ID_BYTES * (start + length)]
        yield doc_id, start, length, len(
            ids
        ) // ID_BYTES, sequence_id, offset, segment_ids
        offset += length
