"""Join each posting (a small numeric record with a hashed `key`) to the earliest posting with the same key.

There are nearly as many postings as words, so they are shuffled as packed binary payloads. Each block of texts sends
only its earliest posting per key to that key's bucket, and the rest are joined to the result afterwards. This
prevents hot keys from causing task skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from minutebook.llm.corpus import DOCUMENT_KEY
from minutebook.llm.tasks import Columns, map_chunks
from minutebook.llm.text import RaggedArray, group_bounds, mix
from minutebook.session import parallelism

POSTINGS_AT_ONCE = 400_000
# Bucket IDs count up from 0; block IDs count down from -1.
_PACK_SCHEMA = "pack binary, receiver long, sender long"


def summarize_recurring_postings(
    texts: DataFrame,
    post: Callable[..., Columns],
    posting: str,
    order: Sequence[str],
    expected: float,
    summarize: Callable[[np.ndarray], Columns],
    fields: str,
) -> DataFrame:
    """Apply `summarize` to postings whose key occurs more than once, returning rows with schema `fields`.

    `post` maps a chunk of `texts` to postings with schema `posting`; `expected` is their estimated total count.
    `summarize` receives a structured array, and a text's postings are never split across calls. Each record also has
    `source_<name>`, the earliest posting's value for each sort field in `order`, and `is_shared`, true if the key
    occurs in multiple documents. Row order within each partition of `texts` must be deterministic so that a retried
    task produces the same blocks.
    """
    field_dtypes = {
        field.name: field.type.to_pandas_dtype()
        for field in to_arrow_schema(StructType.fromDDL(posting))
    }
    request_dtype = np.dtype(
        [*field_dtypes.items(), ("recurs", bool), ("is_shared", bool)]
    )
    response_dtype = np.dtype(
        [
            *request_dtype.descr,
            *((f"source_{name}", field_dtypes[name]) for name in order),
        ]
    )
    num_buckets = max(
        parallelism(texts.sparkSession), math.ceil(expected / POSTINGS_AT_ONCE)
    )

    def build_requests(chunks: Iterator[tuple[list, ...]]) -> Iterator[Columns]:
        for block_index, rows in enumerate(
            _blocks((post(*chunk) for chunk in chunks), request_dtype)
        ):
            block_id = -1 - (TaskContext.get().partitionId() << 32 | block_index)
            rows = rows.take(np.argsort(_rehash_keys(rows)))
            is_earliest = _resolve_earliest_postings(rows, order) == np.arange(
                len(rows)
            )
            requests = rows.compress(is_earliest)
            deferred = rows.compress(~is_earliest)
            yield _pack_records(
                requests,
                ((_rehash_keys(requests) >> 32) + (1 << 31)) * num_buckets >> 32,
                block_id,
            )
            yield _pack_records(deferred, np.full(len(deferred), block_id), block_id)

    def resolve_requests(chunks: Iterator[tuple[list, ...]]) -> Iterator[Columns]:
        for receiver, packs in _group_packs_by_receiver(chunks):
            if receiver < 0:
                yield {
                    "pack": [packs[receiver]],
                    "receiver": [receiver],
                    "sender": [receiver],
                }
                continue
            rows = _unpack_records(packs.values(), request_dtype)
            senders = np.repeat(
                list(packs),
                [len(pack) // request_dtype.itemsize for pack in packs.values()],
            )
            key_order = np.argsort(rows["key"])
            group_sizes = np.diff(group_bounds(rows["key"][key_order]))
            recurring = key_order[
                np.repeat(group_sizes > 1, group_sizes) | rows["recurs"][key_order]
            ]
            rows, sender_order = rows.take(recurring), np.argsort(recurring)
            earliest = _resolve_earliest_postings(rows, order)
            source_columns = {f"source_{name}": rows[name][earliest] for name in order}
            yield _pack_records(
                records(
                    _records_to_columns(rows) | source_columns, response_dtype
                ).take(sender_order),
                senders[recurring[sender_order]],
                receiver,
            )

    def join_and_summarize(chunks: Iterator[tuple[list, ...]]) -> Iterator[Columns]:
        for block_id, packs in _group_packs_by_receiver(chunks):
            deferred = _unpack_records([packs.pop(block_id, b"")], request_dtype)
            responses = _unpack_records(packs.values(), response_dtype)
            key_order = np.argsort(responses["key"])
            joined = responses.take(
                key_order[np.searchsorted(responses["key"][key_order], deferred["key"])]
            )
            for name in field_dtypes:
                joined[name] = deferred[name]
            yield summarize(np.concatenate([responses, joined]))

    def shuffle_by_receiver(packs_df: DataFrame) -> DataFrame:
        return packs_df.repartition("receiver").sortWithinPartitions("receiver")

    requests_df = shuffle_by_receiver(map_chunks(texts, build_requests, _PACK_SCHEMA))
    return map_chunks(
        shuffle_by_receiver(map_chunks(requests_df, resolve_requests, _PACK_SCHEMA)),
        join_and_summarize,
        fields,
    )


def sort_and_group(
    rows: np.ndarray, keys: Sequence[str], order_by: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by `keys` then `order_by`, and the offsets of the groups with equal `keys`."""
    rows = rows.take(np.lexsort([rows[name] for name in (order_by, *reversed(keys))]))
    return rows, group_bounds(*(rows[name] for name in keys))


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from `values`, using `bounds` as offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def records(columns: Columns, kind: np.dtype) -> np.ndarray:
    """Convert `columns`, which must include `key`, to a structured array of dtype `kind`. Missing fields are zero."""
    rows = np.zeros(len(columns["key"]), kind)
    for name, values in columns.items():
        rows[name] = values
    return rows


def to_blobs(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Like `lists`, but return a binary column to avoid per-element conversion in Spark and Python."""
    data = values.tobytes()
    return [
        data[start:end] for start, end in pairwise((bounds * values.itemsize).tolist())
    ]


def from_blobs(column: Sequence[bytes], kind: np.dtype) -> RaggedArray:
    """Deserialize a binary column produced by `to_blobs`."""
    return RaggedArray.of_sizes(
        np.frombuffer(b"".join(column), kind),
        [len(blob) // kind.itemsize for blob in column],
    )


def _rehash_keys(rows: np.ndarray) -> np.ndarray:
    """Spread keys uniformly with a bijective hash. MinHash values are small and would otherwise share a bucket."""
    return mix(rows["key"].view(np.uint64)).view(np.int64)


def _resolve_earliest_postings(rows: np.ndarray, order: Sequence[str]) -> np.ndarray:
    """Map records grouped by key to the index of their key's earliest. Updates `recurs` and `is_shared` in place."""
    bounds = group_bounds(rows["key"])
    starts, sizes = bounds[:-1], np.diff(bounds)
    earliest = starts.copy()
    candidates = np.flatnonzero(np.repeat(sizes > 1, sizes))
    rows["recurs"][candidates] = True
    for name in order:
        values = rows[name][candidates]
        candidate_bounds = group_bounds(rows["key"][candidates])
        candidates = candidates[
            values
            == np.repeat(
                np.minimum.reduceat(values, candidate_bounds[:-1]),
                np.diff(candidate_bounds),
            )
        ]
    earliest[sizes > 1] = candidates[group_bounds(rows["key"][candidates])[:-1]]
    earliest = np.repeat(earliest, sizes)
    for name in set(DOCUMENT_KEY) & set(order):
        rows["is_shared"] |= rows[name] != rows[name][earliest]
    is_shared = np.zeros(len(rows), bool)
    is_shared[earliest[rows["is_shared"]]] = True
    rows["is_shared"] = is_shared[earliest]
    return earliest


def _blocks(chunks: Iterable[Columns], kind: np.dtype) -> Iterator[np.ndarray]:
    buffer, num_rows = [], 0
    for columns in chunks:
        buffer.append(records(columns, kind))
        if (num_rows := num_rows + len(buffer[-1])) >= POSTINGS_AT_ONCE:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.concatenate(buffer)


def _records_to_columns(rows: np.ndarray) -> dict[str, np.ndarray]:
    return {name: rows[name] for name in rows.dtype.names}


def _pack_records(rows: np.ndarray, receivers: np.ndarray, sender: int) -> Columns:
    """Serialize records into one payload per run of equal `receivers`, byte-transposed for better compression."""
    data = rows.view(np.uint8).reshape(-1, rows.itemsize)
    bounds = group_bounds(receivers)
    packs = [
        np.ascontiguousarray(data[start:end].T).tobytes()
        for start, end in pairwise(bounds)
    ]
    return {
        "pack": packs,
        "receiver": receivers[bounds[:-1]],
        "sender": np.full(len(packs), sender),
    }


def _unpack_records(packs: Iterable[bytes], kind: np.dtype) -> np.ndarray:
    parts = [
        np.frombuffer(pack, np.uint8).reshape(kind.itemsize, -1).T for pack in packs
    ]
    return np.ascontiguousarray(np.concatenate(parts)).reshape(-1).view(kind)


def _group_packs_by_receiver(
    chunks: Iterable[tuple[list, ...]],
) -> Iterator[tuple[int, dict[int, bytes]]]:
    """Yield each receiver with its payloads, keyed by sender."""
    for receiver, rows in groupby(
        (row for chunk in chunks for row in zip(*chunk)), itemgetter(1)
    ):
        yield receiver, {sender: pack for pack, _, sender in rows}
