"""Streaming counters that write typed events or raw log messages to a store.

The store's claims make processing idempotent, whether one batch is retried after a crash or the whole log is
replayed after losing the checkpoint. In normal operation, a claim index avoids reading the claims for each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from minutebook.functions.aggregates import alias_columns
from minutebook.operators.decode import decode_payloads, is_poison, is_usable
from minutebook.operators.dedupe import COUNTED_FIELDS
from minutebook.session import cached, run_concurrently
from minutebook.sources.dataset import Commit, Snapshot, Table
from minutebook.sources.event_log import BROKER_POSITION
from minutebook.sources.store import UNCLAIMED_COLUMN, Store, claim_and_count
from minutebook.streaming.claim_index import ClaimIndex
from minutebook.streaming.runner import BatchHandler, RunMode, consume, get_query_id

HandlerWrapper = Callable[[BatchHandler], BatchHandler]


class PoisonMessageError(ValueError):
    """Raised when a counter in strict mode encounters an invalid payload."""


class EventCounter:
    """Counts typed events. When event ids are sharded across counters, each counter has its own `scope`."""

    def __init__(
        self, store: Store, order: Sequence[str] = ("seq",), scope: str | None = None
    ):
        self.store = store
        self.order = list(order)
        self.scope = scope

    def run(
        self,
        stream_df: DataFrame,
        reader: str,
        mode: RunMode | None = None,
        wrap: HandlerWrapper | None = None,
    ) -> int:
        """Count `stream_df` from the checkpoint named `reader` and return the number of recovered failures.

        `wrap` optionally decorates the batch handler for timing or fault injection.
        """
        checkpoint_dir = self.store.progress_folder(reader)
        index = ClaimIndex(self.store, checkpoint_dir, self.scope)
        handler = partial(self._apply, index=index, reader=reader)
        return consume(
            index.beside(self.decode(stream_df)),
            wrap(handler) if wrap else handler,
            checkpoint_dir,
            mode,
            "update",
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> int:
        """Process one batch without a claim index and return its row count."""
        return self._apply(
            self.decode(batch_df).withColumn(
                UNCLAIMED_COLUMN, F.lit(None).cast("boolean")
            ),
            batch_id,
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode input rows into events. Rows with a null `event_id` are not counted."""
        return df

    def tallies(self) -> dict[str, Column]:
        """Return the aggregate expressions to evaluate on each decoded batch for `write`."""
        return {}

    def write(
        self,
        commit: Commit,
        write_counts: Callable[[], object],
        decoded_df: DataFrame,
        stats: Row,
    ) -> None:
        """Write a batch to `commit`. `write_counts` adds the batch's claims and rollups."""
        write_counts()

    def tidy(self) -> None:
        """Run compaction between batches."""
        self.store.compact_recent()

    def _apply(
        self,
        batch_df: DataFrame,
        batch_id: int,
        index: ClaimIndex | None = None,
        reader: str = "",
    ) -> int:
        is_data_row = F.col(UNCLAIMED_COLUMN).isNull()
        agg_exprs = {
            "rows": F.count_if(is_data_row),
            "brings_seed": ClaimIndex.brings_seed(),
            "batch_id": F.lit(batch_id),
        }
        with cached(batch_df):
            stats = batch_df.agg(*alias_columns(agg_exprs | self.tallies())).first()
            if not (stats.rows or stats.brings_seed):
                return 0
            decoded_df = batch_df.filter(is_data_row).drop(UNCLAIMED_COLUMN)
            with self.store.commit(self.scope) as commit:
                use_index = index is not None and index.vouches_for(
                    commit.base, batch_id, stats.brings_seed
                )
                events_df = (batch_df if use_index else decoded_df).filter(
                    F.col("event_id").isNotNull()
                )
                self.write(
                    commit,
                    partial(claim_and_count, commit, events_df, self.order),
                    decoded_df,
                    stats,
                )
                if index is not None:
                    index.note_batch(commit, batch_id, stats.brings_seed)
                    self._note_rows_read(commit, reader, stats)
        self.tidy()
        return stats.rows

    def _note_rows_read(self, commit: Commit, reader: str, stats: Row) -> None:
        query_id = get_query_id(self.store.spark)
        saved_query_id, last_batch_id, total_rows = commit.base.notes.get(
            f"read/{reader}"
        ) or (None, -1, 0)
        if saved_query_id != query_id:
            last_batch_id, total_rows = -1, 0
        if stats.batch_id > last_batch_id:
            commit.notes[f"read/{reader}"] = (
                query_id,
                stats.batch_id,
                total_rows + stats.rows,
            )


class LogCounter(EventCounter):
    """Counts log messages. `position_schema` maps the columns that identify and order messages to their types.

    Null payloads are skipped. Invalid payloads go to the dead-letter table in the same commit as the claims, so
    they cannot block consumption. With `strict`, they fail the whole batch instead.
    """

    def __init__(
        self,
        store: Store,
        position_schema: Mapping[str, str] = BROKER_POSITION,
        strict: bool = False,
    ):
        super().__init__(store, list(position_schema))
        self.strict = strict
        position_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in position_schema.items()
        )
        self.letters = Table(
            "dead_letters", f"{position_ddl}, reason string, payload string"
        )

    def dead_letters(self) -> DataFrame:
        """Return one row per invalid message, with its `reason` and original `payload`."""
        return self.store.read(self.letters)

    def decode(self, df: DataFrame) -> DataFrame:
        return decode_payloads(df).select(
            *self.order,
            *COUNTED_FIELDS,
            F.when(is_usable(), F.col("event_id")).alias("event_id"),
            F.when(is_poison(), F.col("payload")).alias("payload"),
            "reason",
        )

    def tallies(self) -> dict[str, Column]:
        return {"poison": F.count("reason")}

    def write(
        self,
        commit: Commit,
        write_counts: Callable[[], object],
        decoded_df: DataFrame,
        stats: Row,
    ) -> None:
        if not stats.poison:
            write_counts()
            return
        dead_letters_df = decoded_df.filter(is_poison()).select(
            *self.order, "reason", "payload"
        )
        if self.strict:
            example = dead_letters_df.first()
            raise PoisonMessageError(
                f"batch {stats.batch_id} has {stats.poison} unusable payloads, such as {example}"
            )
        min_position = dead_letters_df.agg(F.min(self.order[0])).scalar()
        existing_df = commit.base.read(self.letters).filter(
            F.col(self.order[0]) >= min_position
        )
        new_df = dead_letters_df.distinct().join(existing_df, self.order, "left_anti")
        run_concurrently(
            self.store.spark, write_counts, partial(commit.append, self.letters, new_df)
        )

    def tidy(self) -> None:
        super().tidy()
        self.store.merge_recent(self.letters)


def get_rows_read(snapshot: Snapshot, reader: str) -> int:
    """Return the number of rows consumed under the checkpoint named `reader`, excluding redelivered batches."""
    _, _, total_rows = snapshot.notes.get(f"read/{reader}") or (None, -1, 0)
    return total_rows
