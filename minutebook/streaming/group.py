"""A consumer group that writes to one store and rebalances when a consumer fails.

Event ids are hash-partitioned into more shards than there are consumers. Each shard has one owner at a time and
its own checkpoint, so reassigning it only requires the new owner to resume from that checkpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from minutebook.functions.wire import assign_partition
from minutebook.session import run_concurrently
from minutebook.sources.feeds import FileFeed, replay_by_shard
from minutebook.sources.store import Store
from minutebook.streaming.counter import EventCounter, HandlerWrapper
from minutebook.streaming.runner import RunMode

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Consumer:
    """A consumer group member. `wrap` optionally decorates its batch handlers for timing or fault injection."""

    name: str
    wrap: HandlerWrapper | None = None


def split_into_shards(
    events_df: DataFrame, num_shards: int, path: str
) -> dict[str, FileFeed]:
    """Write the events as one feed per shard, each in `seq` order."""
    return replay_by_shard(
        events_df.withColumn("share", assign_partition("event_id", num_shards)),
        ["seq"],
        path,
        "share",
    )


def drain_as_group(
    store: Store, feeds: Mapping[str, FileFeed], consumers: Sequence[Consumer]
) -> list[dict[str, str]]:
    """Count all feeds into `store` and return the shard assignments, initially and after each rebalance.

    A consumer that fails on any shard stops all its shards and leaves the group. Once the remaining consumers have
    drained their own shards, they take over the unfinished ones, resuming each from its checkpoint. A batch that
    was written but not checkpointed is redelivered and deduplicated against its existing claims.
    """
    members, pending_shards, assignments = list(consumers), list(feeds), []
    while pending_shards:
        if not members:
            raise RuntimeError(
                f"every consumer has failed; shares {pending_shards} are not drained"
            )
        owners = dict(zip(pending_shards, cycle(members)))
        modes = {member: RunMode(max_attempts=1) for member in members}
        tasks = (
            partial(_drain_shard, store, shard, feeds[shard], owner, modes[owner])
            for shard, owner in owners.items()
        )
        run_concurrently(store.spark, *tasks)
        assignments.append({shard: owner.name for shard, owner in owners.items()})
        members = [member for member in members if not modes[member].stop.is_set()]
        pending_shards = [
            shard for shard, owner in owners.items() if owner not in members
        ]
    return assignments


def _drain_shard(
    store: Store, share: str, feed: FileFeed, owner: Consumer, mode: RunMode
) -> None:
    try:
        EventCounter(store, scope=share).run(
            feed.stream(store.spark), f"share-{share}", mode, owner.wrap
        )
    except StreamingQueryException:
        logger.warning(
            "consumer %s failed on share %s and leaves the group", owner.name, share
        )
        mode.stop.set()
