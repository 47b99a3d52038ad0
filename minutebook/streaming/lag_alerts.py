"""Emit an alert whenever a consumer group's lag state changes on a partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.lag import lag_state
from minutebook.functions.times import to_epoch_minute
from minutebook.operators.decode import PARTITION_KEY
from minutebook.operators.offsets import (
    GROUP_PARTITION_KEY,
    compute_lag_at_polls,
    deduplicate_polls,
)
from minutebook.operators.ordered import latest, with_running_aggregates
from minutebook.operators.skew import join_low_cardinality_keys
from minutebook.session import cached
from minutebook.sources.dataset import Commit, Table
from minutebook.streaming.two_streams import TwoStreamJob

_GROUP_PARTITION_SCHEMA = "consumer_group string, topic string, partition_id bigint"
ALERTS = Table(
    "alerts",
    f"{_GROUP_PARTITION_SCHEMA}, probed_at timestamp, lag bigint, state string, previous_state string",
    append_only=True,
)
STATES = Table("states", f"{_GROUP_PARTITION_SCHEMA}, at timestamp, state string")


class LagAlerts(TwoStreamJob):
    """Tracks lag state, retaining only each group-partition's latest commit and state, plus rows not yet finalized."""

    waiting = Table(
        "waiting",
        f"{_GROUP_PARTITION_SCHEMA}, at timestamp, commit_id bigint, committed_offset bigint, end_offset bigint",
    )

    @classmethod
    def signals(cls, probes_df: DataFrame, commits_df: DataFrame) -> DataFrame:
        """Combine the offset probe and offset commit streams into the input for `run`."""
        return cls.side_by_side(
            probes_df.withColumnRenamed("probed_at", "at"),
            commits_df.withColumnRenamed("committed_at", "at"),
        )

    def settle(
        self, commit: Commit, buffered_df: DataFrame, watermark_us: Column
    ) -> None:
        states_df = commit.base.read(STATES)
        with cached(
            _readings(buffered_df.filter(F.unix_micros("at") < watermark_us))
        ) as samples_df:
            commit.append(ALERTS, _find_state_changes(samples_df, states_df))
        new_alerts_df = commit.added(ALERTS).select(
            *GROUP_PARTITION_KEY, F.col("probed_at").alias("at"), "state"
        )
        commit.replace(
            STATES,
            _get_latest_per_group_partition(
                states_df.unionByName(new_alerts_df), "at", "state"
            ),
        )

    def still_needed(self, buffered_df: DataFrame, watermark_us: Column) -> DataFrame:
        is_finalized = F.unix_micros("at") < watermark_us
        commits_df = buffered_df.filter(is_finalized & F.col("commit_id").isNotNull())
        latest_commits_df = _get_latest_per_group_partition(
            commits_df, "at", "commit_id", "committed_offset"
        )
        return buffered_df.filter(~is_finalized).unionByName(
            latest_commits_df, allowMissingColumns=True
        )

    def alerts(self) -> DataFrame:
        """Return all state changes so far. A group-partition's first alert has a null `previous_state`."""
        return self.read(ALERTS)


def _readings(signals_df: DataFrame) -> DataFrame:
    """Compute lag and state at each successful poll, for every group that has committed on the partition by then."""
    commits_df = signals_df.filter(F.col("commit_id").isNotNull()).withColumnRenamed(
        "at", "committed_at"
    )
    polls_df = deduplicate_polls(
        signals_df.filter(F.col("end_offset").isNotNull()).withColumnRenamed(
            "at", "probed_at"
        )
    )
    group_polls_df = join_low_cardinality_keys(
        polls_df,
        commits_df.select(*GROUP_PARTITION_KEY).distinct(),
        PARTITION_KEY,
        ["at"],
    )
    return (
        compute_lag_at_polls(group_polls_df, commits_df)
        .filter(F.col("committed_offset").isNotNull())
        .select(
            *GROUP_PARTITION_KEY,
            F.col("probed_at").alias("at"),
            "lag",
            lag_state(F.col("lag")).alias("state"),
        )
    )


def _find_state_changes(samples_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Return the samples whose state differs from the previous one, taking initial states from `states_df`."""
    timeline_df = samples_df.unionByName(states_df, allowMissingColumns=True)
    with_previous_df = with_running_aggregates(
        timeline_df,
        GROUP_PARTITION_KEY,
        ["at"],
        to_epoch_minute("at"),
        previous=latest("at", "state", before=True),
    )
    previous_state = F.col("previous.state")
    return with_previous_df.filter(
        F.col("lag").isNotNull() & ~previous_state.eqNullSafe(F.col("state"))
    ).select(
        *GROUP_PARTITION_KEY,
        F.col("at").alias("probed_at"),
        "lag",
        "state",
        previous_state.alias("previous_state"),
    )


def _get_latest_per_group_partition(df: DataFrame, *columns: str) -> DataFrame:
    return (
        df.groupBy(*GROUP_PARTITION_KEY)
        .agg(F.max(F.struct(*columns)).alias("latest"))
        .select(*GROUP_PARTITION_KEY, "latest.*")
    )
