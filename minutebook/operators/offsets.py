"""Consumer lag and progress, computed from polled partition end offsets and committed consumer group offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.aggregates import sum_or_zero
from minutebook.functions.lag import consumer_lag, lag_state, read_position
from minutebook.functions.times import micros_between, to_epoch_minute
from minutebook.operators.decode import (
    PARTITION_KEY,
    deduplicate_messages,
    payload_bytes,
)
from minutebook.operators.ordered import (
    assign_range_blocks,
    latest,
    running_row_count,
    with_running_aggregates,
)
from minutebook.operators.search import find_first_at_or_above
from minutebook.operators.skew import join_low_cardinality_keys
from minutebook.session import materialize

SUBSCRIPTION_KEY = ("consumer_group", "topic")
GROUP_PARTITION_KEY = ("consumer_group", *PARTITION_KEY)
COMMIT_ORDER = ("committed_at", "commit_id")


def get_end_offsets(probes: DataFrame) -> DataFrame:
    """Return each partition's `end_offset` from its latest successful poll."""
    successful_polls = probes.filter(F.col("end_offset").isNotNull())
    latest_end_offset = F.max_by("end_offset", F.struct("probed_at", "end_offset"))
    return successful_polls.groupBy(*PARTITION_KEY).agg(
        latest_end_offset.alias("end_offset")
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's latest `committed_offset` per partition, even if an earlier one was higher."""
    return commits.groupBy(*GROUP_PARTITION_KEY).agg(
        F.max_by("committed_offset", F.struct(*COMMIT_ORDER)).alias("committed_offset")
    )


def get_subscriptions(commits: DataFrame) -> DataFrame:
    """Return the distinct (consumer group, topic) pairs. Any past commit counts as a subscription."""
    return commits.select(*SUBSCRIPTION_KEY).distinct()


def compute_partition_lag(probes: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each group's current lag on every polled partition of its subscribed topics."""
    group_offsets = _with_committed_offsets(get_end_offsets(probes), commits)
    return group_offsets.select(
        *GROUP_PARTITION_KEY,
        "end_offset",
        "committed_offset",
        consumer_lag().alias("lag"),
    )


def compute_topic_lag(probes: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each group's lag and dashboard `state` per topic. A topic without polls has zero lag."""
    group_offsets = _with_committed_offsets(
        get_end_offsets(probes), commits, how="left"
    )
    topic_lag = group_offsets.groupBy(*SUBSCRIPTION_KEY).agg(
        F.count("partition_id").alias("partitions"),
        sum_or_zero(consumer_lag()).alias("lag"),
    )
    return topic_lag.withColumn("state", lag_state(F.col("lag")))


def total_lag(probes: DataFrame, commits: DataFrame, group: str, topic: str) -> Column:
    """Return one group's lag on one topic as a scalar subquery. Without commits, every message counts as lag."""
    matches_topic = F.col("topic") == topic
    committed_offsets = get_committed_offsets(
        commits.filter(matches_topic & (F.col("consumer_group") == group))
    )
    end_offsets = get_end_offsets(probes.filter(matches_topic))
    return (
        end_offsets.join(committed_offsets, list(PARTITION_KEY), "left")
        .agg(sum_or_zero(consumer_lag()))
        .scalar()
    )


def deduplicate_polls(probes: DataFrame) -> DataFrame:
    """Return one row per partition and poll time (`at`), keeping the highest `end_offset`."""
    return probes.groupBy(*PARTITION_KEY, F.col("probed_at").alias("at")).agg(
        F.max("end_offset").alias("end_offset")
    )


def compute_lag_at_polls(group_polls: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the lag at each row of `group_polls`, the output of `deduplicate_polls` with a `consumer_group`.

    The as-of join is implemented as a union of polls and commits, forward-filling the latest offset of each.
    Both are first deduplicated by timestamp, so a one-minute block per group and partition stays small.
    """
    is_commit = F.col("committed_offset").isNotNull()
    deduplicated_commits = commits.groupBy(
        *GROUP_PARTITION_KEY, F.col("committed_at").alias("at")
    ).agg(F.max_by("committed_offset", "commit_id").alias("committed_offset"))
    forward_filled = with_running_aggregates(
        group_polls.unionByName(deduplicated_commits, allowMissingColumns=True),
        GROUP_PARTITION_KEY,
        ["at"],
        to_epoch_minute("at"),
        poll=latest("at", "end_offset", where=F.col("end_offset").isNotNull()),
        commit=latest("at", "committed_offset", where=is_commit),
    )
    return (
        forward_filled.filter(~is_commit & F.col("poll").isNotNull())
        .select(
            *GROUP_PARTITION_KEY,
            F.col("at").alias("probed_at"),
            "poll.end_offset",
            "commit.committed_offset",
        )
        .withColumn("lag", consumer_lag())
    )


def compute_lag_history(probes: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each group's lag at every poll of its topics. Failed polls use the last known end offset."""
    group_polls = join_low_cardinality_keys(
        deduplicate_polls(probes),
        get_subscriptions(commits),
        ["topic"],
        ["partition_id", "at"],
    )
    return compute_lag_at_polls(group_polls, commits)


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that rewound the offset, with the rewind size and when the group regained its previous offset."""
    valid_commits = commits.filter(F.col("committed_offset") >= 0)
    commit_history = with_running_aggregates(
        valid_commits,
        GROUP_PARTITION_KEY,
        COMMIT_ORDER,
        assign_range_blocks(valid_commits, COMMIT_ORDER),
        place=running_row_count(),
        previous=latest(*COMMIT_ORDER, "committed_offset", before=True),
    )
    commit_history = materialize(
        commit_history.withColumn("previous", F.col("previous.committed_offset"))
    )
    series = commit_history.withColumnsRenamed(
        {"committed_offset": "height", "committed_at": "answer"}
    )
    rewinds = commit_history.filter(F.col("committed_offset") < F.col("previous"))
    return find_first_at_or_above(
        series,
        rewinds.withColumnsRenamed({"place": "after", "previous": "target"}),
        GROUP_PARTITION_KEY,
    ).select(
        "commit_id",
        *GROUP_PARTITION_KEY,
        "committed_at",
        F.col("target").alias("previous_offset"),
        (F.col("target") - F.col("committed_offset")).alias("replayed"),
        F.col("answer").alias("recovered_at"),
    )


def compute_pending_backlog(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the count, size and age of each group's unconsumed messages.

    The log is scanned once. Each partition is split into a few offset ranges at the groups' read positions. Each
    range is pre-aggregated, and a group sums the ranges at or after its position.
    """
    messages = deduplicate_messages(log, "appended_at", payload_bytes().alias("bytes"))
    boundaries = (
        get_committed_offsets(commits)
        .groupBy(*PARTITION_KEY)
        .agg(F.collect_set(read_position()).alias("cuts"))
    )
    range_start = F.coalesce(
        F.array_max(F.filter("cuts", lambda boundary: boundary <= F.col("log_offset"))),
        F.lit(0),
    )
    offset_ranges = materialize(
        join_low_cardinality_keys(
            messages, boundaries, PARTITION_KEY, ["log_offset"], "left"
        )
        .groupBy(*PARTITION_KEY, range_start.alias("start"))
        .agg(
            F.count("*").alias("messages"),
            F.sum("bytes").alias("bytes"),
            F.min("appended_at").alias("oldest"),
            F.max("appended_at").alias("newest"),
        )
    )

    def when_pending(name: str) -> Column:
        return F.when(F.col("start") >= read_position(), F.col(name))

    backlog = (
        _with_committed_offsets(offset_ranges, commits)
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(
            sum_or_zero(when_pending("messages")).alias("pending"),
            sum_or_zero(when_pending("bytes")).alias("pending_bytes"),
            F.min(when_pending("oldest")).alias("oldest_pending_at"),
        )
    )
    return backlog.withColumn(
        "age_us",
        micros_between(
            "oldest_pending_at", offset_ranges.agg(F.max("newest")).scalar()
        ),
    )


def _with_committed_offsets(
    partitions: DataFrame, commits: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each partition to the groups subscribed to its topic and to their committed offsets, if any."""
    return (
        get_subscriptions(commits)
        .join(partitions, "topic", how)
        .join(get_committed_offsets(commits), list(GROUP_PARTITION_KEY), "left")
    )
